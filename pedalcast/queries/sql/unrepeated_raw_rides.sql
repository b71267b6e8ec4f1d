SELECT * FROM (${complete_raw_rides}) SEMI JOIN (${single_ride_ids}) USING (ride_id)
