-- Energy and prices per local clock hour.
WITH traded AS (
    SELECT hour(timezone('Europe/Berlin', timezone('UTC', delivery_start))) AS clock_hour,
        avg(price_eur_mwh) AS traded_price_eur_mwh
    FROM mean_trade_price
    GROUP BY clock_hour
)
SELECT local_hour, sum(forecast_mwh) AS forecast_mwh, sum(actual_mwh) AS actual_mwh,
    avg(market_price_eur_mwh) AS report_price_eur_mwh, traded_price_eur_mwh
FROM performance_rows
LEFT JOIN traded ON clock_hour = local_hour
GROUP BY local_hour, traded_price_eur_mwh
