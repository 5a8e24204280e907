-- Price indices per product.
WITH trades AS (
    SELECT *, epoch_us(delivery_start) - epoch_us(execution_time) AS ahead
    FROM checked_trades
    WHERE feed = 'public' AND status = 'ok'
)
SELECT delivery_start, delivery_end, first(price ORDER BY execution_time, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY execution_time, trade_id) AS close_price, sum(volume) AS volume_mw,
    sum(price * volume) / sum(volume) AS vwap_all,
    sum(price * volume) FILTER (ahead BETWEEN 1 AND 10800000000)
        / sum(volume) FILTER (ahead BETWEEN 1 AND 10800000000) AS vwap_last_3h,
    sum(price * volume) FILTER (ahead BETWEEN 1 AND 3600000000)
        / sum(volume) FILTER (ahead BETWEEN 1 AND 3600000000) AS vwap_last_1h
FROM trades
GROUP BY delivery_start, delivery_end
