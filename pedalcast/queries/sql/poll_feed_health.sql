WITH outcomes AS (
    SELECT
        place_id, polled_at::DATE AS poll_day,
        CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN date IS NULL THEN 'undated'
            WHEN date < lag(date) OVER alike THEN 'went_back'
            WHEN date IS DISTINCT FROM lag(date) OVER alike THEN 'advanced'
            WHEN (temp, temp_feel, humidity, rain) IS DISTINCT FROM lag((temp, temp_feel, humidity, rain)) OVER alike
                THEN 'revised'
            ELSE 'repeated'
        END AS outcome
    FROM (${judged_polls})
    WINDOW alike AS (PARTITION BY place_id, reason IS NULL AND date IS NOT NULL ORDER BY poll_seq)
)
SELECT
    place_id, poll_day, count(*) AS n_polls,
    count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'undated') AS undated,
    count(*) FILTER (outcome = 'advanced') AS advanced, count(*) FILTER (outcome = 'went_back') AS went_back,
    count(*) FILTER (outcome = 'repeated') AS repeated, count(*) FILTER (outcome = 'revised') AS revised
FROM outcomes
GROUP BY ALL
