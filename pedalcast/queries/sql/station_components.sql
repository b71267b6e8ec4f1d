WITH RECURSIVE routes AS (SELECT place_id, start_station_id AS a, end_station_id AS b FROM (${rides_clean})),
both_ways AS (SELECT place_id, a, b FROM routes UNION ALL SELECT place_id, b, a FROM routes),
links AS (SELECT place_id, a, b FROM both_ways WHERE a <> b GROUP BY ALL HAVING count(*) >= 3),
reached AS (
    SELECT place_id, a AS station_id, a FROM both_ways
    UNION
    SELECT place_id, station_id, b FROM reached JOIN links USING (place_id, a)
)
SELECT place_id, station_id, min(a) AS component_id, count(DISTINCT a) AS component_size FROM reached GROUP BY ALL
