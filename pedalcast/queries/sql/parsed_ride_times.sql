SELECT
    ride_id,
    if(regexp_full_match(started_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'),
        try_cast(started_at[:26] AS TIMESTAMP), NULL) AS started_at,
    if(regexp_full_match(ended_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'),
        try_cast(ended_at[:26] AS TIMESTAMP), NULL) AS ended_at
FROM rides_raw
