SELECT ride_id FROM (${copies_per_ride_id}) WHERE copies = 1
