-- One row per contract and issue; overlaps by comparing contracts in pairs.
WITH contracts AS (
    SELECT *, coalesce(contract_end, 'infinity') AS last_day FROM contracts_latest
), checked AS (
    SELECT c.contract_id, c.asset_id, unnest([
        if(price_model = 'fixed' AND price IS NULL, 'missing_price', NULL),
        if(fee_model IN ('fixed_as_produced', 'fixed_for_capacity') AND fee IS NULL,
            'missing_fee', NULL),
        if(fee_model = 'percent_of_market' AND fee_percent IS NULL, 'missing_fee_percent', NULL),
        if(price_model IN ('fixed', 'market'), NULL, 'unknown_price_model'),
        if(fee_model IN ('fixed_as_produced', 'fixed_for_capacity', 'percent_of_market'),
            NULL, 'unknown_fee_model'),
        if(metering_point_id <> '', NULL, 'missing_metering_point'),
        if(contract_begin <= last_day, NULL, 'bad_period'),
        if(t.asset_id IS NULL, 'unknown_asset', NULL),
        if(abs(capacity * 1000 - capacity_kw) > 0.5, 'capacity_mismatch', NULL)
    ]) AS issue
    FROM contracts c
    LEFT JOIN technical_latest t ON t.asset_id = c.asset_id
)
SELECT contract_id, issue, asset_id FROM checked WHERE issue IS NOT NULL
UNION
SELECT a.contract_id, 'overlap', a.asset_id
FROM contracts a
JOIN contracts b ON a.asset_id = b.asset_id AND a.contract_id <> b.contract_id
WHERE a.asset_id <> '' AND a.contract_begin IS NOT NULL AND b.contract_begin IS NOT NULL
    AND greatest(a.contract_begin, b.contract_begin) <= least(a.last_day, b.last_day)
