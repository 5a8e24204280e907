-- The number, sum and mean of the flat-rate invoices.
SELECT count(*) AS total_invoices, coalesce(sum(total_gross), 0) AS total_gross_eur,
    avg(total_gross) AS average_gross_eur
FROM simple_invoice_job
