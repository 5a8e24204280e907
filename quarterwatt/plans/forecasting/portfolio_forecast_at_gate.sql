-- The latest against the tradeable forecast, over all assets.
SELECT delivery_start, sum(l.value_kw) AS latest_kw, count(*) AS assets,
    sum(coalesce(t.value_kw, 0)) AS tradeable_kw, count(t.value_kw) AS tradeable_assets,
    sum(abs(l.value_kw - coalesce(t.value_kw, 0))) AS late_change_kw
FROM forecast_latest l
LEFT JOIN forecast_tradeable t USING (asset_id, delivery_start)
GROUP BY delivery_start
