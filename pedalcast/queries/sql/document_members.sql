WITH usable AS MATERIALIZED (
    SELECT body, date, temp, temp_feel, humidity, rain
    FROM (${judged_polls}) JOIN weather_polls USING (poll_seq)
    WHERE reason IS NULL
),
members AS (
    SELECT
        *,
        ['$.location.name', '$.location.lat', '$.location.lon', '$.location.tz_id', '$.location.localtime_epoch',
            '$.current.last_updated_epoch'] AS paths,
        [if(json_type(body, path) = 'VARCHAR', body ->> path, NULL) FOR path IN paths] AS texts,
        [if(json_type(body, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), body ->> path, NULL) FOR path IN paths] AS numbers,
        [if(json_type(body, path) IN ('BIGINT', 'UBIGINT'), body ->> path, NULL)::HUGEINT FOR path IN paths] AS integers,
        [if(n BETWEEN -62135596800 AND 253402300799, n * 1000000, NULL)::BIGINT FOR n IN integers] AS microseconds
    FROM usable
)
SELECT
    texts[1] AS location_name, numbers[2]::DOUBLE AS latitude, numbers[3]::DOUBLE AS longitude, texts[4] AS tz_id,
    make_timestamp(microseconds[5]) AS fetched_utc, make_timestamp(microseconds[6]) AS observed_utc,
    date, temp, temp_feel, humidity, rain
FROM members
