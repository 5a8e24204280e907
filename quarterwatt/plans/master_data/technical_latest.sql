-- Each asset's newest entry.
SELECT * EXCLUDE (line_no)
FROM technical_entries
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY snapshot_at DESC, line_no DESC) = 1
