-- The records of each feed by status.
WITH meter_records AS (
    SELECT kw, delivery_start_utc AS start,
        regexp_extract(file_name, '(?s)^final_production_.+_(\d{8})\.csv$', 1) AS stamp
    FROM final_production
), price_records AS (
    SELECT *, datum || ' ' || von AS start, datum || ' ' || bis AS finish FROM imbalance_prices
), statuses AS (
    SELECT 'live_messages' AS source, status, 1 AS copies FROM live_message_validation
    UNION ALL
    SELECT 'forecast_messages', status, 1 FROM forecast_message_validation
    UNION ALL
    SELECT feed || '_trades', status, copies FROM checked_trades
    UNION ALL
    SELECT 'final_production',
        CASE
            WHEN try_strptime(stamp, '%Y%m%d') IS NULL THEN 'bad_file_name'
            WHEN try_strptime(start, '%Y-%m-%d %H:%M:%S.%f UTC') IS NULL
                OR NOT regexp_full_match(start, '\d{4}-\d\d-\d\d \d\d:(00|15|30|45):00\.0{6} UTC')
                THEN 'bad_time'
            WHEN isfinite(kw) THEN 'ok'
            ELSE 'bad_value'
        END, 1
    FROM meter_records
    UNION ALL
    SELECT 'redispatch_flags',
        CASE
            WHEN NOT regexp_full_match(file_name, '(?s)redispatch_flag_.+_\d{8}_\d{4}\.csv')
                THEN 'bad_file_name'
            WHEN try_strptime(delivery_start, '%Y-%m-%dT%H:%M:%SZ') IS NULL
                OR NOT regexp_full_match(delivery_start, '\d{4}-\d\d-\d\dT\d\d:(00|15|30|45):00Z')
                THEN 'bad_time'
            WHEN is_redispatched IN (0, 1) THEN 'ok'
            ELSE 'bad_flag'
        END, 1
    FROM redispatch_flags
    UNION ALL
    SELECT 'compensation_prices',
        CASE
            WHEN try_strptime(delivery_start_utc, '%Y-%m-%d %H:%M:%S.%f UTC') IS NULL
                OR NOT regexp_full_match(
                    delivery_start_utc, '\d{4}-\d\d-\d\d \d\d:(00|15|30|45):00\.0{6} UTC')
                THEN 'bad_time'
            WHEN isfinite(price_eur_mwh) THEN 'ok'
            ELSE 'bad_price'
        END, 1
    FROM compensation_prices
    UNION ALL
    SELECT 'imbalance_prices',
        CASE
            WHEN NOT regexp_matches(file_name, '^imbalance_price_(final|estimate)_')
                THEN 'bad_file_name'
            WHEN zeitzone IS DISTINCT FROM 'UTC' THEN 'bad_time_zone'
            WHEN try_strptime(start, '%d.%m.%Y %H:%M') IS NULL
                OR try_strptime(finish, '%d.%m.%Y %H:%M') IS NULL
                OR NOT regexp_full_match(start || finish, '(\d\d\.\d\d\.\d{4} \d\d:\d\d){2}')
                THEN 'unreadable_time'
            WHEN NOT regexp_matches(von, ':(00|15|30|45)$') THEN 'off_grid_time'
            WHEN regexp_full_match(rebap_unterdeckt, '-?\d+(,\d+)?')
                AND regexp_full_match(rebap_ueberdeckt, '-?\d+(,\d+)?') THEN 'ok'
            ELSE 'bad_price'
        END, 1
    FROM price_records
)
SELECT source, status, sum(copies)::BIGINT AS records,
    100 * records / sum(records) OVER (PARTITION BY source) AS share_pct
FROM statuses
GROUP BY source, status
