-- Capacity and production per technology.
SELECT asset_type, count(*) AS assets, sum(p.capacity_mw) AS capacity_mw,
    CASE WHEN sum(sum(p.capacity_mw)) OVER () > 0
        THEN 100 * sum(p.capacity_mw) / sum(sum(p.capacity_mw)) OVER () END AS capacity_share_pct,
    sum(total_actual_mwh) AS production_mwh
FROM performance_report_job p
GROUP BY asset_type
