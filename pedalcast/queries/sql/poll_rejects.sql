SELECT poll_seq, place_id, polled_at, reason FROM (${judged_polls}) WHERE reason IS NOT NULL
