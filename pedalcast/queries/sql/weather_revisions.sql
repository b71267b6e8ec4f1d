WITH history AS (SELECT *, ${comfort_level} AS level FROM (${weather_hourly_history})),
opened AS (SELECT *, valid_from AS run_at FROM history),
closed AS (SELECT *, valid_to AS run_at FROM history WHERE valid_to IS NOT NULL)
SELECT
    place_id, run_at,
    count(*) FILTER (closed.level IS NULL) AS added_hours,
    count(opened.level + closed.level) AS revised_hours,
    count(*) FILTER (opened.level IS NULL) AS withdrawn_hours,
    max(abs(opened.temp - closed.temp)) AS max_temp_change,
    count(*) FILTER (opened.level <> closed.level) AS comfort_changes
FROM opened FULL JOIN closed USING (place_id, date, run_at)
GROUP BY ALL
