-- The newest usable compensation price per quarter-hour.
SELECT try_strptime(delivery_start_utc, '%Y-%m-%d %H:%M:%S.%f UTC') AS delivery_start,
    first(price_eur_mwh ORDER BY file_name DESC, line_no DESC) AS price_eur_mwh
FROM compensation_prices
WHERE regexp_full_match(delivery_start_utc, '\d{4}-\d\d-\d\d \d\d:(00|15|30|45):00\.0{6} UTC')
    AND delivery_start IS NOT NULL AND isfinite(price_eur_mwh)
GROUP BY delivery_start
