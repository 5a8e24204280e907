-- Each invoice's total on the meter files known the day after its month, and on all files.
WITH first_rows AS (
    SELECT b.*, coalesce(
        (SELECT first(kw ORDER BY issued_on DESC, line_no DESC)
         FROM usable_meter_records r JOIN asset_metering_points a USING (metering_point_id)
         WHERE a.asset_id = b.asset_id AND r.delivery_start = b.delivery_start
            AND r.issued_on <= b.invoice_month + INTERVAL 1 MONTH),
        measured_kw, if(redispatched, 0, forecast_kw)) / 4000 AS first_mwh
    FROM billable_rows b
), first_invoices AS (
    SELECT invoice_month, contract_id, sum(first_mwh * coalesce(vwap_eur_mwh, 0)) AS market_eur,
        CASE price_model WHEN 'fixed' THEN sum(first_mwh) * price WHEN 'market' THEN market_eur END
        - CASE fee_model
            WHEN 'fixed_as_produced' THEN sum(first_mwh) * fee
            WHEN 'fixed_for_capacity' THEN capacity * fee
            WHEN 'percent_of_market' THEN fee_percent / 100 * market_eur END
        + coalesce(sum(forecast_kw / 4000 * compensation_price) FILTER (redispatched), 0) AS eur
    FROM first_rows
    WHERE first_mwh IS NOT NULL
    GROUP BY invoice_month, contract_id, price_model, price, fee_model, fee, fee_percent, capacity
)
SELECT invoice_month, contract_id, if(f.contract_id IS NULL, 0, eur) AS first_net_eur,
    net_eur AS current_net_eur, if(abs(net_eur - first_net_eur) > 0.005, 2, 1) AS latest_version,
    if(latest_version = 2, 1.19 * net_eur - 1.19 * first_net_eur, 0) AS correction_gross_eur
FROM monthly_invoice_job
LEFT JOIN first_invoices f USING (invoice_month, contract_id)
WHERE entry = 'total'
