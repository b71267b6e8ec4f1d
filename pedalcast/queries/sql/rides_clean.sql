WITH extracts AS (SELECT *, NULL AS run_at FROM rides_raw)
SELECT * EXCLUDE (run_at) FROM (${cleaned_extracts})
