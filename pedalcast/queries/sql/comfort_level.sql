CASE
    WHEN rain IS NULL THEN 4
    WHEN rain > 10 THEN 3
    WHEN humidity > 80 AND temp > 85 THEN 1
    WHEN humidity < 40 AND temp BETWEEN 60 AND 75 THEN 2
    ELSE 4
END
