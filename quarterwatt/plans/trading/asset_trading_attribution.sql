-- Each quarter-hour's trading result, shared out by the tradeable forecast and summed per date.
WITH offers AS (
    SELECT asset_id, delivery_start, value_kw,
        value_kw / sum(value_kw) OVER (PARTITION BY delivery_start) AS part
    FROM forecast_tradeable
    WHERE value_kw > 0
)
SELECT if(part IS NULL, 'unallocated', 'asset') AS scope, coalesce(asset_id, 'NONE') AS asset_id,
    timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE AS delivery_date,
    count(*) AS quarter_hours, coalesce(sum(value_kw / 4000), 0) AS tradeable_mwh,
    sum(coalesce(part, 1) * net_sold_mw / 4) AS net_sold_mwh,
    sum(coalesce(part, 1) * p.pnl_eur) AS pnl_eur
FROM pnl_quarter_hour p
LEFT JOIN offers USING (delivery_start)
GROUP BY ALL
