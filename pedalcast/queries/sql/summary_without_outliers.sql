SELECT start_year AS year, start_month AS month, ${monthly_measures}
FROM (${rides_within_duration_limit})
GROUP BY ALL
