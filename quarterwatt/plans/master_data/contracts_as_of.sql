-- The contracts in force on 30 March 2025, as known on that day.
SELECT *
FROM contract_snapshots
WHERE snapshot_at::DATE <= DATE '2025-03-30'
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY snapshot_at DESC) = 1
    AND DATE '2025-03-30' BETWEEN contract_begin AND coalesce(contract_end, 'infinity')
