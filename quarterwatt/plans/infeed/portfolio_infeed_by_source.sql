-- The portfolio's estimate per quarter-hour, split by source.
SELECT delivery_start, sum(e.best_kw) AS best_kw, count(*) AS assets,
    sum(if(data_source = 'final', e.best_kw, 0)) AS from_final_kw,
    sum(if(data_source = 'measured', e.best_kw, 0)) AS from_measured_kw,
    sum(if(data_source = 'forecast', e.best_kw, 0)) AS from_forecast_kw,
    count(*) FILTER (data_source = 'final') AS final_assets,
    count(*) FILTER (redispatched) AS redispatched_assets
FROM best_of_infeed_priority e
GROUP BY delivery_start
