-- Every valid trade as quarter-hour deliveries.
WITH slots AS (
    SELECT *, unnest(range(delivery_start, delivery_end, INTERVAL 15 MINUTE)) AS slot
    FROM checked_trades
    WHERE status = 'ok'
)
SELECT feed, trade_id, slot AS delivery_start, slot + INTERVAL 15 MINUTE AS delivery_end,
    lower(side) AS side, volume AS volume_mw, price AS price_eur_mwh, volume / 4 AS energy_mwh
FROM slots
