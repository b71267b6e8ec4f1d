SELECT payload_id, date FROM (${payload_slots})
