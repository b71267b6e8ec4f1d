SELECT ride_id, count(*) AS copies FROM (${complete_raw_rides}) GROUP BY ride_id
