-- The firm's result per local month.
WITH traded AS (
    SELECT date_trunc('month', timezone('Europe/Berlin', timezone('UTC', delivery_start)))::DATE
        AS month_start, sum(pnl_eur) AS pnl
    FROM pnl_quarter_hour
    GROUP BY month_start
), penalised AS (
    SELECT date_trunc('month', timezone('Europe/Berlin', timezone('UTC', delivery_start)))::DATE
        AS month_start, sum(cost_eur) AS penalties
    FROM imbalance_quarter_hour
    GROUP BY month_start
), billed AS (
    SELECT invoice_month AS month_start, sum(payout_eur) AS payouts, sum(fee_eur) AS fees,
        count(coalesce(p.problem, f.problem)) AS problems
    FROM infeed_payout p
    JOIN contract_fees f USING (invoice_month, contract_id)
    GROUP BY month_start
)
SELECT month_start, coalesce(pnl, 0) AS trading_eur, coalesce(payouts, 0) AS payout_eur,
    coalesce(fees, 0) AS fee_eur, coalesce(penalties, 0) AS imbalance_eur,
    trading_eur + fee_eur - payout_eur - imbalance_eur AS margin_eur,
    coalesce(problems, 0) AS contracts_with_problem
FROM traded
FULL JOIN billed USING (month_start)
FULL JOIN penalised USING (month_start)
