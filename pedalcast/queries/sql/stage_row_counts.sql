WITH extracts AS (SELECT * FROM rides_raw),
responses AS (SELECT *, NULL AS run_at FROM hourly_payloads),
slots AS (${response_slots})
SELECT 'rides' AS flow, 'extracted' AS stage, count(*) AS n_rows FROM rides_raw
UNION ALL SELECT 'rides', 'complete', count(*)
    FROM (${graded_rides})
    WHERE missing_column IS NULL AND malformed_column IS NULL
UNION ALL SELECT 'rides', 'unique', count(*) FROM (${rides_clean})
UNION ALL SELECT 'weather_hourly', 'extracted', count(*) FROM slots
UNION ALL SELECT 'weather_hourly', 'complete', count(*) FROM slots WHERE complete
UNION ALL SELECT 'weather_hourly', 'unique', count(*) FROM (${hourly_weather})
