SELECT * FROM (${observations}) QUALIFY date IS NULL OR poll_seq = max(poll_seq) OVER (PARTITION BY place_id, date)
