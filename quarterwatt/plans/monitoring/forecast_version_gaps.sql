-- Runs of missing forecast versions, found by listing every version that was due.
WITH due AS (
    SELECT asset_id, local_date, unnest(range(expected_versions)) AS slot
    FROM forecast_version_coverage
), timed AS (
    SELECT *,
        timezone('UTC', timezone('Europe/Berlin', local_date::TIMESTAMP)) + to_minutes(15 * slot)
            AS version
    FROM due
), missing AS (
    SELECT *, slot - row_number() OVER (PARTITION BY asset_id, local_date ORDER BY slot) AS run
    FROM timed
    ANTI JOIN forecast_message_validation USING (asset_id, version)
)
SELECT asset_id, local_date, min(version) AS first_missing, max(version) AS last_missing,
    count(*) AS missing_versions
FROM missing
GROUP BY asset_id, local_date, run
