SELECT
    place_id, start_year, member_casual, rideable_type, count(*) AS total_rides, ${average_duration} AS average_duration
FROM (${rides_clean})
GROUP BY CUBE (place_id, start_year, member_casual, rideable_type)
HAVING count(*) > 0
