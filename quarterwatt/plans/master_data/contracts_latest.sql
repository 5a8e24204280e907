-- Each contract's newest record.
SELECT *
FROM contract_snapshots
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY snapshot_at DESC) = 1
