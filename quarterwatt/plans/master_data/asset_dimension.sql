-- Each asset with its default rates, replaced by the newest agreed ones.
WITH agreed AS (
    SELECT asset_id,
        first(price ORDER BY file_name DESC, line_no DESC) FILTER (NOT isnan(price)) AS price,
        first(fee ORDER BY file_name DESC, line_no DESC) FILTER (NOT isnan(fee)) AS fee
    FROM price_overrides
    GROUP BY asset_id
), plants AS (
    SELECT asset_id, asset_id LIKE '%WND%' AS wind, coalesce(capacity_kw, 0) AS capacity_kw
    FROM technical_latest
)
SELECT asset_id, if(wind, 'wind', 'solar') AS asset_type,
    if(wind, 'Wind Farm ', 'Solar Farm ') || asset_id AS asset_name,
    capacity_kw, capacity_kw / 1000 AS capacity_mw,
    coalesce(price, if(wind, 45, 50)) AS price, coalesce(fee, if(wind, 2, 2.5)) AS fee
FROM plants
LEFT JOIN agreed USING (asset_id)
