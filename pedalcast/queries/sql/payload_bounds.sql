SELECT payload_id, make_timestamp(time_start * 1000000) AS time_start, make_timestamp(time_end * 1000000) AS time_end
FROM hourly_payloads
