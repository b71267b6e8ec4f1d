SELECT place_id, date, temp, lag(temp) OVER in_time AS temp_before, lead(temp) OVER in_time AS temp_after
FROM (${merged_observations})
WHERE date IS NOT NULL AND temp IS NOT NULL
WINDOW in_time AS (PARTITION BY place_id ORDER BY date)
QUALIFY lead(date) OVER in_time <= lag(date) OVER in_time + INTERVAL 120 MINUTE
    AND (temp - greatest(temp_before, temp_after) > 15 OR least(temp_before, temp_after) - temp > 15)
