-- The energy per plant name.
SELECT asset_name, asset_type, sum(actual_mwh) AS actual_mwh FROM performance_rows GROUP BY ALL
