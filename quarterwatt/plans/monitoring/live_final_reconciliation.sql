-- Live measurements against meter values per asset and local day.
SELECT asset_id, timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE AS delivery_date,
    count(*) AS quarter_hours, sum(measured_kw) / 4000 AS live_mwh,
    sum(final_kw) / 4000 AS final_mwh, avg(abs(measured_kw - final_kw)) AS mean_abs_diff_kw,
    max(abs(measured_kw - final_kw)) AS max_abs_diff_kw,
    if(final_mwh > 0, live_mwh / final_mwh, NULL) AS live_to_final
FROM best_of_infeed_priority
WHERE measured_kw IS NOT NULL AND final_kw IS NOT NULL
GROUP BY asset_id, delivery_date
