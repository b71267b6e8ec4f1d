-- The hourly rows of `responses`, each run_at on its own.
SELECT
    place_id, date, temp, temp_feel, humidity, rain, ${calendar_parts},
    max(temp) OVER same_day AS day_temp_max, min(temp) OVER same_day AS day_temp_min, payload_id, run_at
FROM (
    SELECT * FROM (${response_slots})
    WHERE complete
    QUALIFY row_number() OVER (PARTITION BY run_at, place_id, date ORDER BY payload_id DESC) = 1
)
WINDOW same_day AS (PARTITION BY run_at, place_id, date::DATE)
