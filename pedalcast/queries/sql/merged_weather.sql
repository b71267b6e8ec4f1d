WITH target AS (${stored_weather}),
arrivals AS (SELECT * EXCLUDE (poll_seq) FROM (${merged_observations}))
SELECT * FROM target ANTI JOIN arrivals USING (place_id, date)
UNION ALL
SELECT arrivals.* FROM arrivals LEFT JOIN target USING (place_id, date)
