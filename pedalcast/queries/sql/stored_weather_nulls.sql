WITH counts AS (
    SELECT count(*) AS n_rows, count(COLUMNS(['date', 'temp', 'temp_feel', 'humidity', 'rain']))
    FROM (${stored_weather})
)
SELECT column_name, n_rows, n_rows - filled AS failures, n_rows = filled AS passed
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
