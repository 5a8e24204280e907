-- The local dates that have measured quarter-hours.
SELECT timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE AS delivery_date,
    count(DISTINCT asset_id) AS assets, count(*) AS quarter_hours
FROM measured_quarter_hour
GROUP BY delivery_date
