-- The reporting groups by revenue, with their figures as text.
WITH rounded AS (
    SELECT asset_id, num_trades,
        round_even(round(revenue_eur * 100, 4), 0) / 100 AS revenue,
        round_even(round(net_volume_mw * 100, 4), 0) / 100 AS volume,
        round_even(round(vwap_eur_mwh * 100, 4), 0) / 100 AS price
    FROM trading_metrics_job
)
SELECT asset_id, (row_number() OVER (ORDER BY revenue DESC, asset_id))::INTEGER AS revenue_rank,
    revenue_rank = 1 AS is_best,
    row_number() OVER (ORDER BY num_trades DESC, asset_id) = 1 AS is_most_active,
    format('€{:,.2f}', if(revenue = 0, 0, revenue)) AS revenue_text,
    format('{:+.2f} MW', if(volume = 0, 0, volume)) AS net_volume_text,
    format('€{:.2f}/MWh', if(price = 0, 0, price)) AS vwap_text
FROM rounded
