WITH changes AS (
    SELECT * FROM (${polled_observations})
    WHERE date IS NOT NULL
    QUALIFY (date, temp, temp_feel, humidity, rain)
        IS DISTINCT FROM lag((date, temp, temp_feel, humidity, rain)) OVER (PARTITION BY place_id ORDER BY poll_seq)
)
SELECT * RENAME (polled_at AS valid_from), lead(polled_at) OVER (PARTITION BY place_id ORDER BY poll_seq) AS valid_to
FROM changes
