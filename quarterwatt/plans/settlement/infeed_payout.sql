-- The monthly payout per contract.
SELECT invoice_month, contract_id, asset_id, price_model, sum(mwh) AS production_mwh,
    sum(if(price_model = 'market' AND vwap_eur_mwh IS NULL, mwh, 0)) AS unpriced_mwh,
    CASE price_model WHEN 'fixed' THEN sum(mwh) * price
        WHEN 'market' THEN sum(mwh * coalesce(vwap_eur_mwh, 0)) END AS payout_eur,
    CASE WHEN price_model = 'fixed' AND price IS NULL THEN 'missing_price'
        WHEN price_model IS NULL OR price_model NOT IN ('fixed', 'market') THEN 'unknown_model'
    END AS problem
FROM billable_rows
GROUP BY invoice_month, contract_id, asset_id, price_model, price
