-- One flat-rate invoice per asset.
WITH produced AS (
    SELECT asset_id, sum(best_of_infeed_kw) / 1000 AS mwh FROM best_of_infeed_job GROUP BY asset_id
), events AS (
    SELECT asset_id,
        if(isnan(compensation_price), NULL, compensation_price) * forecast_kw / 1000 AS amount
    FROM redispatch_events
    LEFT JOIN best_of_infeed_job USING (asset_id, delivery_start)
), compensated AS (
    SELECT asset_id, sum(amount) AS eur, count(*) - count(amount) AS unmatched
    FROM events
    GROUP BY asset_id
), exact AS (
    SELECT asset_id, coalesce(unmatched, 0) AS unmatched_events, coalesce(mwh, 0) AS production_mwh,
        production_mwh * price AS base_payout, production_mwh * fee AS fees,
        coalesce(eur, 0) AS redispatch_payout, base_payout - fees + redispatch_payout AS total_net,
        total_net * 0.19 AS vat, total_net + vat AS total_gross
    FROM asset_dimension
    LEFT JOIN produced USING (asset_id)
    LEFT JOIN compensated USING (asset_id)
)
SELECT asset_id, DATE '2025-05-02' AS invoice_date,
    round_even(round(COLUMNS(* EXCLUDE (asset_id, unmatched_events)) * 100, 7), 0) / 100,
    unmatched_events
FROM exact
