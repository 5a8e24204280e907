-- The forecast rows of the four assets with the highest mean.
WITH ranked AS (
    SELECT asset_id, avg(value_kw) AS mean_kw,
        row_number() OVER (ORDER BY round(avg(value_kw), 6) DESC, asset_id) AS place
    FROM asset_forecast
    GROUP BY asset_id
)
SELECT place::INTEGER AS asset_rank, asset_id, mean_kw, delivery_start, value_kw
FROM asset_forecast
JOIN ranked USING (asset_id)
WHERE place <= 4
