WITH extracts AS (SELECT * FROM rides_raw)
SELECT * EXCLUDE (missing_column, malformed_column) FROM (${graded_rides}) WHERE missing_column IS NULL
