-- The netted against the separate imbalance cost per quarter-hour.
WITH summed AS (
    SELECT delivery_start, count(*) AS assets, sum(abs(imbalance_mwh)) AS gross_mwh,
        if(abs(sum(imbalance_mwh)) < 1e-9, 0, sum(imbalance_mwh)) AS net_mwh,
        sum(cost_eur) AS separate_cost_eur
    FROM imbalance_quarter_hour
    GROUP BY delivery_start
)
SELECT s.*, abs(net_mwh) * if(net_mwh < 0, short_price, long_price) AS netted_cost_eur
FROM summed s
LEFT JOIN imbalance_price_series USING (delivery_start)
