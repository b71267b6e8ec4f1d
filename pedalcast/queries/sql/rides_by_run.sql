WITH extracts AS (SELECT * FROM ride_reloads)
SELECT * FROM (${cleaned_extracts})
