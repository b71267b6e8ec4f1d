WITH counted AS (
    SELECT * FROM (${weather_comfort}) QUALIFY date = max(date) OVER (PARTITION BY place_id ORDER BY poll_seq)
)
SELECT
    poll_seq, place_id, date,
    lag(comfort_index) OVER (PARTITION BY place_id ORDER BY poll_seq) AS previous_index, comfort_index
FROM counted
QUALIFY previous_index IS DISTINCT FROM comfort_index
