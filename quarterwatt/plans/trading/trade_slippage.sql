-- Each own trade against the public trades of the 30 minutes before it, by a plain range join.
SELECT o.trade_id, count(p.trade_id) AS market_trades,
    sum(p.price * p.volume) / sum(p.volume) AS benchmark_eur_mwh,
    (o.price - benchmark_eur_mwh) * if(lower(o.side) = 'sell', 1, -1) * o.volume
        * epoch(o.delivery_end - o.delivery_start) / 3600 AS gain_eur
FROM checked_trades o
LEFT JOIN checked_trades p ON p.feed = 'public' AND p.status = 'ok'
    AND p.delivery_start = o.delivery_start AND p.delivery_end = o.delivery_end
    AND p.execution_time >= o.execution_time - INTERVAL 30 MINUTE
    AND p.execution_time < o.execution_time
WHERE o.feed = 'private' AND o.status = 'ok'
GROUP BY o.trade_id, o.side, o.price, o.volume, o.delivery_start, o.delivery_end
