-- The infeed rows of the four assets with the highest mean.
WITH ranked AS (
    SELECT asset_id, avg(best_of_infeed_kw) AS mean_kw,
        row_number() OVER (ORDER BY round(avg(best_of_infeed_kw), 6) DESC, asset_id) AS place
    FROM best_of_infeed_job
    GROUP BY asset_id
)
SELECT place::INTEGER AS asset_rank, asset_id, mean_kw, delivery_start, best_of_infeed_kw
FROM best_of_infeed_job
JOIN ranked USING (asset_id)
WHERE place <= 4
