-- Runs of consecutive turned-off quarter-hours.
WITH marked AS (
    SELECT *, delivery_start - INTERVAL 15 MINUTE IS DISTINCT FROM
        lag(delivery_start) OVER (PARTITION BY asset_id ORDER BY delivery_start) AS begins
    FROM best_of_infeed_priority
    WHERE redispatched
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY asset_id ORDER BY delivery_start) AS run
    FROM marked
)
SELECT asset_id, min(delivery_start) AS episode_start,
    max(delivery_start) + INTERVAL 15 MINUTE AS episode_end, count(*) AS quarter_hours,
    sum(coalesce(forecast_kw, 0)) / 4000 AS lost_mwh,
    count(*) - count(forecast_kw) AS without_forecast
FROM numbered
GROUP BY asset_id, run
