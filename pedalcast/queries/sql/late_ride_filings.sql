WITH extracts AS (SELECT * FROM rides_raw),
first_copies AS (
    SELECT started_at, file_month, lead(file_month) OVER in_turn AS copied_in
    FROM (${graded_rides})
    WHERE missing_column IS NULL AND malformed_column IS NULL
    WINDOW in_turn AS (PARTITION BY ride_id ORDER BY file_month)
    QUALIFY row_number() OVER in_turn = 1 AND copied_in IS DISTINCT FROM file_month
),
events AS (
    SELECT started_at, file_month, true AS arrives FROM first_copies
    UNION ALL
    SELECT started_at, copied_in, false FROM first_copies WHERE copied_in IS NOT NULL
),
counts AS (
    SELECT
        started_at[1:4]::INT AS year, started_at[6:7]::INT AS month,
        (file_month // 100 - year) * 12 + file_month % 100 - month AS months_late,
        count(*) FILTER (arrives) AS n_rides, count(*) FILTER (NOT arrives) AS n_withdrawn
    FROM events
    GROUP BY ALL
)
SELECT *, sum(n_rides) OVER (same_month ORDER BY months_late) / sum(n_rides) OVER same_month AS share_so_far
FROM counts
WINDOW same_month AS (PARTITION BY year, month)
