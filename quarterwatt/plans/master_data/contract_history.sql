-- One row per contract and run of snapshots with equal terms.
WITH starts AS (
    SELECT *,
        (asset_id, contract_begin, contract_end, price_model, price, fee_model, fee, fee_percent)
            AS terms
    FROM contract_snapshots
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY contract_id ORDER BY snapshot_at)
)
SELECT contract_id, (row_number() OVER in_order)::INTEGER AS revision, snapshot_at AS valid_from,
    lead(snapshot_at) OVER in_order AS valid_to,
    asset_id, contract_begin, contract_end, price_model, price, fee_model, fee, fee_percent
FROM starts
WINDOW in_order AS (PARTITION BY contract_id ORDER BY snapshot_at)
