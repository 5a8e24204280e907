-- The first fifty infeed rows.
SELECT (row_number() OVER (ORDER BY asset_id, delivery_start))::INTEGER AS row_no, *
FROM best_of_infeed_job
QUALIFY row_no <= 50
