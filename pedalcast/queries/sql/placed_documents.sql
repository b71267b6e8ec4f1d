WITH located AS (${document_members}),
nearest AS (
    SELECT place_id, start_lat AS latitude, start_lng AS longitude
    FROM (SELECT DISTINCT latitude AS start_lat, longitude AS start_lng FROM located)
    JOIN (SELECT place_id, latitude AS end_lat, longitude AS end_lng FROM places)
        ON abs(end_lat - start_lat) <= 0.5 AND abs(end_lng - start_lng) <= 0.5
    QUALIFY row_number() OVER (PARTITION BY start_lat, start_lng ORDER BY ${great_circle_km}, place_id) = 1
)
SELECT place_id, located.* FROM located LEFT JOIN nearest USING (latitude, longitude)
