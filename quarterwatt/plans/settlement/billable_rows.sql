-- Every contract with each estimate of its asset on a day that it covers, and that row's prices.
WITH dated AS (
    SELECT *, timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE AS day
    FROM best_of_infeed_priority
)
SELECT date_trunc('month', day)::DATE AS invoice_month, c.*, e.* EXCLUDE (asset_id),
    best_kw / 4000 AS mwh, vwap_eur_mwh, price_eur_mwh AS compensation_price
FROM contracts_latest c
JOIN dated e ON e.asset_id = c.asset_id
    AND day BETWEEN contract_begin AND coalesce(contract_end, 'infinity')
LEFT JOIN market_vwap USING (delivery_start)
LEFT JOIN compensation_price_series USING (delivery_start)
