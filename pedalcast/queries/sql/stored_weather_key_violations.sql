SELECT place_id, observed_at AS date, count(*) AS n_rows
FROM weather_stored
GROUP BY ALL
HAVING count(*) > 1 OR observed_at IS NULL
