-- Each monthly invoice with its addressee and the energy that lacks binding meter values.
WITH billed AS (
    SELECT invoice_month, contract_id, asset_id, email, count(*) AS quarter_hours,
        count(*) FILTER (data_source <> 'final') AS provisional_quarter_hours,
        coalesce(sum(mwh) FILTER (data_source <> 'final'), 0) AS provisional_mwh
    FROM billable_rows
    GROUP BY ALL
)
SELECT invoice_month, contract_id, asset_id, email, quarter_hours, provisional_quarter_hours,
    volume_mwh AS production_mwh, provisional_mwh, net_eur, vat_eur, gross_eur, complete
FROM billed
JOIN monthly_invoice_job USING (invoice_month, contract_id)
WHERE entry = 'total'
