-- Each contract's last record in each snapshot.
SELECT contract_id, try_strptime(file_name, 'asset_contracts_%Y%m%d_%H%M%S.csv') AS snapshot_at,
    asset_id, metering_point_id, if(isnan(capacity), NULL, capacity) AS capacity, technology,
    contract_begin, contract_end, price_model, if(isnan(price), NULL, price) AS price, fee_model,
    if(isnan(fee), NULL, fee) AS fee, if(isnan(fee_percent), NULL, fee_percent) AS fee_percent,
    email
FROM asset_contracts
WHERE contract_id <> '' AND snapshot_at IS NOT NULL
    AND regexp_full_match(file_name, 'asset_contracts_\d{8}_\d{6}\.csv')
QUALIFY row_number() OVER (PARTITION BY contract_id, file_name ORDER BY line_no DESC) = 1
