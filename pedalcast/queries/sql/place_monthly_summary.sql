SELECT place_id, start_year AS year, start_month AS month, ${monthly_measures}
FROM (${rides_clean})
GROUP BY ALL
