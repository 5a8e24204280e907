-- The tradeable forecast less what was sold.
WITH expected AS (
    SELECT delivery_start, sum(value_kw) / 1000 AS mw FROM forecast_tradeable GROUP BY ALL
)
SELECT delivery_start, coalesce(mw, 0) AS forecast_mw, coalesce(p.net_sold_mw, 0) AS net_sold_mw,
    forecast_mw - coalesce(p.net_sold_mw, 0) AS open_mw, open_mw / 4 AS open_mwh
FROM expected
FULL JOIN pnl_quarter_hour p USING (delivery_start)
