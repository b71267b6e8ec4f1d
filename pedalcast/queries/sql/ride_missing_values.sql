WITH texts AS (
    SELECT row_number() OVER () AS line, file_month, COLUMNS(* EXCLUDE (place_id, file_month))::VARCHAR FROM rides_raw
),
cells AS (
    SELECT *, coalesce(cell, '') IN ${missing_markers} AS missing, count_if(missing) OVER (PARTITION BY line) AS gaps
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line, file_month))))
)
SELECT
    file_month, column_name, count(*) AS n_rows,
    count(*) FILTER (cell IS NULL) AS null_rows,
    count(cell) FILTER (missing) AS marker_rows,
    count(*) FILTER (missing AND gaps = 1) AS only_missing_rows
FROM cells
GROUP BY ALL
