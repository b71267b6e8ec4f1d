SELECT * FROM rides_raw SEMI JOIN (${single_ride_ids}) USING (ride_id)
