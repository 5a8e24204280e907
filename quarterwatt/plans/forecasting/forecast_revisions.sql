-- How the forecast for each asset and quarter-hour moved between versions.
WITH curves AS (
    SELECT asset_id, delivery_start, list(value_kw ORDER BY version) AS kw
    FROM forecast_versions
    GROUP BY asset_id, delivery_start
), moves AS (
    SELECT *, [abs(kw[i + 1] - kw[i]) FOR i IN range(1, len(kw))] AS steps FROM curves
)
SELECT asset_id, delivery_start, len(kw) AS versions, kw[1] AS first_kw, kw[-1] AS latest_kw,
    coalesce(list_sum(steps), 0) AS total_change_kw,
    coalesce(list_max(steps), 0) AS largest_change_kw
FROM moves
