-- The four entries of every monthly invoice.
WITH parts AS (
    SELECT invoice_month, contract_id, 'infeed' AS entry, production_mwh AS volume_mwh,
        payout_eur AS net_eur, unpriced_mwh = 0 AS settled
    FROM infeed_payout
    UNION ALL
    SELECT invoice_month, contract_id, 'fees', production_mwh, -fee_eur, unpriced_mwh = 0
    FROM contract_fees
    UNION ALL
    SELECT invoice_month, contract_id, 'redispatch', coalesce(redispatched_mwh, 0),
        coalesce(r.payout_eur, 0), coalesce(r.unpriced_mwh = 0 AND without_forecast = 0, true)
    FROM infeed_payout
    LEFT JOIN redispatch_payout r USING (invoice_month, contract_id)
), entries AS (
    SELECT * FROM parts
    UNION ALL
    SELECT invoice_month, contract_id, 'total', sum(volume_mwh) FILTER (entry = 'infeed'),
        CASE WHEN count(net_eur) = 3 THEN sum(net_eur) END, bool_and(settled)
    FROM parts
    GROUP BY invoice_month, contract_id
)
SELECT invoice_month, contract_id, entry, volume_mwh,
    net_eur / nullif(volume_mwh, 0) AS unit_net_eur_mwh, net_eur, net_eur * 0.19 AS vat_eur,
    net_eur + vat_eur AS gross_eur, settled AND net_eur IS NOT NULL AS complete
FROM entries
