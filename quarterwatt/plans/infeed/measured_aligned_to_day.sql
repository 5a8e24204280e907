-- The measured series, shifted so that it begins on 8 July 2025.
WITH shifted AS (
    SELECT *,
        DATE '2025-07-08'
        - timezone('Europe/Berlin', timezone('UTC', min(delivery_start) OVER ()))::DATE
            AS shift
    FROM measured_quarter_hour
)
SELECT asset_id, s.delivery_start + to_hours(24 * shift) AS delivery_start,
    s.delivery_start AS original_start, shift::INTEGER AS shift_days, measured_kw
FROM shifted s
