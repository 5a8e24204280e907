-- The monthly fee per contract.
SELECT invoice_month, contract_id, fee_model, sum(mwh) AS production_mwh,
    sum(if(fee_model = 'percent_of_market' AND vwap_eur_mwh IS NULL, mwh, 0)) AS unpriced_mwh,
    CASE fee_model
        WHEN 'fixed_as_produced' THEN sum(mwh) * fee
        WHEN 'fixed_for_capacity' THEN capacity * fee
        WHEN 'percent_of_market' THEN fee_percent / 100 * sum(mwh * coalesce(vwap_eur_mwh, 0))
    END AS fee_eur,
    CASE
        WHEN fee_model IS NULL
            OR fee_model NOT IN ('fixed_as_produced', 'fixed_for_capacity', 'percent_of_market')
            THEN 'unknown_model'
        WHEN fee_eur IS NULL THEN 'missing_terms'
    END AS problem
FROM billable_rows
GROUP BY invoice_month, contract_id, fee_model, fee, fee_percent, capacity
