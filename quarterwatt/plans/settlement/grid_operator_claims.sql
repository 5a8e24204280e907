-- The compensation per month, with each asset and quarter-hour once, beside what owners are paid.
WITH losses AS (
    SELECT invoice_month, asset_id, delivery_start, forecast_kw / 4000 AS lost_mwh,
        compensation_price, count(*) AS contracts
    FROM billable_rows
    WHERE redispatched
    GROUP BY ALL
)
SELECT invoice_month, count(DISTINCT asset_id) AS assets,
    coalesce(sum(lost_mwh), 0) AS redispatched_mwh,
    coalesce(sum(lost_mwh) FILTER (compensation_price IS NULL), 0) AS unpriced_mwh,
    coalesce(sum(lost_mwh * compensation_price), 0) AS claim_eur,
    coalesce(sum(lost_mwh * compensation_price * contracts), 0) AS paid_out_eur
FROM losses
GROUP BY invoice_month
