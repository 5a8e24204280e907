-- Metered quarter-hours that a price series lacks.
WITH needed AS (
    SELECT unnest(['market', 'compensation', 'imbalance', 'imbalance_final']) AS series,
        delivery_start, count(*) AS metering_points, sum(final_kw) / 4000 AS exposed_mwh
    FROM final_production_upsert
    GROUP BY delivery_start
), available AS (
    SELECT 'market' AS series, delivery_start FROM market_vwap
    UNION ALL SELECT 'compensation', delivery_start FROM compensation_price_series
    UNION ALL SELECT 'imbalance', delivery_start FROM imbalance_price_series
    UNION ALL SELECT 'imbalance_' || price_kind, delivery_start FROM imbalance_price_series
)
SELECT * FROM needed ANTI JOIN available USING (series, delivery_start)
