SELECT
    ride_id, count(*) AS n_rows, count(DISTINCT place_id) AS n_places,
    min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM (SELECT if(ride_id IN ${missing_markers}, NULL, ride_id) AS ride_id, place_id, file_month FROM rides_raw)
GROUP BY ride_id
HAVING count(*) > 1 OR ride_id IS NULL
