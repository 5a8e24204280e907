-- The best usable imbalance price record per quarter-hour: final before estimate, then newest.
SELECT try_strptime(datum || ' ' || von, '%d.%m.%Y %H:%M') AS delivery_start,
    try_strptime(datum || ' ' || bis, '%d.%m.%Y %H:%M')
        + to_days(CASE WHEN bis = '00:00' THEN 1 ELSE 0 END) AS delivery_end,
    try_cast(replace(rebap_unterdeckt, ',', '.') AS DOUBLE) AS short_price,
    try_cast(replace(rebap_ueberdeckt, ',', '.') AS DOUBLE) AS long_price,
    regexp_extract(file_name, '^imbalance_price_(final|estimate)_', 1) AS price_kind
FROM imbalance_prices
WHERE price_kind <> '' AND zeitzone = 'UTC'
    AND regexp_full_match(datum, '\d\d\.\d\d\.\d{4}')
    AND regexp_full_match(von, '\d\d:(00|15|30|45)') AND regexp_full_match(bis, '\d\d:\d\d')
    AND regexp_full_match(rebap_unterdeckt, '-?\d+(,\d+)?')
    AND regexp_full_match(rebap_ueberdeckt, '-?\d+(,\d+)?')
    AND delivery_start IS NOT NULL AND delivery_end IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY delivery_start ORDER BY price_kind DESC, file_name DESC, line_no DESC) = 1
