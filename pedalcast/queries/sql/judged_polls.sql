-- Each poll with its values, or with the reason for rejecting it. Repeated JSON keys are not covered.
WITH documents AS (SELECT *, if(json_valid(body), body, NULL) AS document FROM weather_polls),
members AS (
    SELECT
        *,
        json_type(document, '$.current.last_updated') AS time_type,
        json_type(
            document, ['$.current.temp_f', '$.current.feelslike_f', '$.current.humidity', '$.current.precip_mm']
        ) AS types,
        document ->> '$.current.last_updated' AS written
    FROM documents
)
SELECT
    poll_seq, place_id, polled_at,
    if(
        regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d'),
        try_cast(written || ':00' AS TIMESTAMP), NULL
    ) AS date,
    try_cast(document ->> '$.current.temp_f' AS DOUBLE) AS temp,
    try_cast(document ->> '$.current.feelslike_f' AS DOUBLE) AS temp_feel,
    try_cast(document ->> '$.current.humidity' AS DOUBLE) AS humidity,
    try_cast(document ->> '$.current.precip_mm' AS DOUBLE) AS rain,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(document, '$.current') IS DISTINCT FROM 'OBJECT' THEN 'no_current'
        WHEN time_type IS NULL OR list_count(types) < 4 THEN 'missing_key'
        WHEN NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], types) THEN 'bad_value'
        WHEN time_type <> 'NULL' AND date IS NULL THEN 'bad_time'
    END AS reason
FROM members
