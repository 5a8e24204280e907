-- The monthly compensation per contract.
SELECT invoice_month, contract_id, count(*) AS quarter_hours,
    count(*) - count(forecast_kw) AS without_forecast,
    coalesce(sum(forecast_kw / 4000), 0) AS redispatched_mwh,
    coalesce(sum(forecast_kw / 4000) FILTER (compensation_price IS NULL), 0) AS unpriced_mwh,
    coalesce(sum(forecast_kw / 4000 * compensation_price), 0) AS payout_eur
FROM billable_rows
WHERE redispatched
GROUP BY invoice_month, contract_id
