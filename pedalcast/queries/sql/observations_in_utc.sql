SELECT *, ${utc_time} AS date_utc
FROM (SELECT *, date AS local_time FROM (${merged_observations}) WHERE date IS NOT NULL)
JOIN (${place_zones}) USING (place_id)
