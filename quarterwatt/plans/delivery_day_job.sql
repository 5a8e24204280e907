-- The headline figures of all batch jobs, each run on one local delivery date at a time.
WITH calendar AS (
    SELECT delivery_start,
        timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE AS delivery_date
    FROM (
        SELECT delivery_start FROM best_of_infeed_priority
        UNION
        SELECT delivery_start FROM private_trades WHERE delivery_start IS NOT NULL
    )
), event_prices AS (
    SELECT asset_id, delivery_start, sum(compensation_price) AS event_price
    FROM redispatch_events
    WHERE NOT isnan(compensation_price)
    GROUP BY ALL
), day_invoices AS (
    SELECT delivery_date, sum(best_of_infeed_kw) / 1000 AS mwh,
        mwh * price - mwh * fee + coalesce(sum(forecast_kw * event_price) / 1000, 0) AS net
    FROM best_of_infeed_job
    JOIN calendar USING (delivery_start)
    JOIN asset_dimension USING (asset_id)
    LEFT JOIN event_prices USING (asset_id, delivery_start)
    GROUP BY delivery_date, asset_id, price, fee
), openings AS (
    SELECT delivery_date, arg_min(price_eur_mwh, delivery_start) AS opening
    FROM mean_trade_price
    JOIN calendar USING (delivery_start)
    GROUP BY ALL
), by_start AS (
    SELECT delivery_start, portfolio_forecast_kw FROM forecast_job
    UNION ALL BY NAME
    SELECT delivery_start, forecast_kw, best_of_infeed_kw FROM best_of_infeed_job
    UNION ALL BY NAME
    SELECT delivery_start, best_kw FROM best_of_infeed_priority
    UNION ALL BY NAME
    SELECT delivery_start, trade_id, revenue_eur FROM trades_prepared
    UNION ALL BY NAME
    SELECT delivery_start, cost_eur FROM imbalance_quarter_hour
), figures AS (
    SELECT *, best_of_infeed_kw / 4000 * coalesce(opening, 50)
        - 50 * abs(forecast_kw / 4000 - best_of_infeed_kw / 4000) AS reported
    FROM by_start
    JOIN calendar USING (delivery_start)
    LEFT JOIN openings USING (delivery_date)
    UNION ALL BY NAME
    SELECT delivery_date, net + net * 0.19 AS gross FROM day_invoices
)
SELECT delivery_date,
    coalesce(sum(portfolio_forecast_kw), 0) / 4000 AS forecast_mwh,
    coalesce(sum(best_of_infeed_kw), 0) / 4000 AS infeed_mwh,
    coalesce(sum(best_kw), 0) / 4000 AS estimate_mwh,
    count(trade_id) AS trades,
    coalesce(sum(revenue_eur), 0) AS trading_revenue_eur,
    coalesce(sum(round_even(round(gross * 100, 7), 0) / 100), 0) AS invoiced_gross_eur,
    coalesce(sum(round_even(round(reported * 100, 7), 0) / 100), 0) AS report_net_eur,
    sum(cost_eur) AS imbalance_cost_eur
FROM figures
GROUP BY delivery_date
