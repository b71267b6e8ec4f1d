SELECT * FROM (${observations}) QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY place_id)
