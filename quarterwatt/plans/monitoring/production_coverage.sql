-- Missing meter values per contracted metering point and local day, against the full grid.
WITH days AS (
    SELECT DISTINCT timezone('Europe/Berlin', timezone('UTC', delivery_start))::DATE AS day
    FROM final_production_upsert
), due AS (
    SELECT DISTINCT metering_point_id, day
    FROM contracts_latest
    JOIN days ON day BETWEEN contract_begin AND coalesce(contract_end, 'infinity')
    WHERE metering_point_id <> ''
), grid AS (
    SELECT *, unnest(range(
        timezone('UTC', timezone('Europe/Berlin', day::TIMESTAMP)),
        timezone('UTC', timezone('Europe/Berlin', (day + 1)::TIMESTAMP)),
        INTERVAL 15 MINUTE)) AS delivery_start
    FROM due
)
SELECT metering_point_id, day AS delivery_date, count(*) AS expected, count(final_kw) AS present,
    expected - present AS missing, min(delivery_start) FILTER (final_kw IS NULL) AS first_missing
FROM grid
LEFT JOIN final_production_upsert USING (metering_point_id, delivery_start)
GROUP BY metering_point_id, day
