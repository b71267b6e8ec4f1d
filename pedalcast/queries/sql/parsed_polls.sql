SELECT poll_seq, date AS last_updated, temp AS temp_f, temp_feel AS feelslike_f, humidity, rain AS precip_mm
FROM (${observations})
UNION ALL BY NAME
SELECT poll_seq, reason FROM (${poll_rejects})
