-- The technology's profile, scaled to an asset's capacity where the asset has no forecast.
WITH plants AS (
    SELECT asset_id, if(asset_id LIKE '%SOL%', 'solar', 'wind') AS asset_type, capacity_kw
    FROM technical_latest
    WHERE capacity_kw > 0
), profiles AS (
    SELECT asset_type, delivery_start, sum(greatest(value_kw, 0)) AS kw,
        max(kw) OVER (PARTITION BY asset_type) AS peak_kw
    FROM forecast_latest
    JOIN plants USING (asset_id)
    GROUP BY asset_type, delivery_start
)
SELECT asset_id, delivery_start, asset_type,
    if(peak_kw > 0, kw / peak_kw * capacity_kw, 0) AS value_kw
FROM plants
JOIN profiles USING (asset_type)
ANTI JOIN forecast_latest USING (asset_id, delivery_start)
