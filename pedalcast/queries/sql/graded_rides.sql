-- Each row of `extracts` with its first missing column and its first malformed time.
-- NaN is found by its text, because DuckDB answers isnan() from Parquet statistics, which leave NaN out.
SELECT
    *,
    CASE
        WHEN coalesce(ride_id, '') IN ${missing_markers} THEN 'ride_id'
        WHEN coalesce(rideable_type, '') IN ${missing_markers} THEN 'rideable_type'
        WHEN coalesce(started_at, '') IN ${missing_markers} THEN 'started_at'
        WHEN coalesce(ended_at, '') IN ${missing_markers} THEN 'ended_at'
        WHEN coalesce(start_station_name, '') IN ${missing_markers} THEN 'start_station_name'
        WHEN coalesce(start_station_id, '') IN ${missing_markers} THEN 'start_station_id'
        WHEN coalesce(end_station_name, '') IN ${missing_markers} THEN 'end_station_name'
        WHEN coalesce(end_station_id, '') IN ${missing_markers} THEN 'end_station_id'
        WHEN coalesce(start_lat::VARCHAR, '') IN ${missing_markers} THEN 'start_lat'
        WHEN coalesce(start_lng::VARCHAR, '') IN ${missing_markers} THEN 'start_lng'
        WHEN coalesce(end_lat::VARCHAR, '') IN ${missing_markers} THEN 'end_lat'
        WHEN coalesce(end_lng::VARCHAR, '') IN ${missing_markers} THEN 'end_lng'
        WHEN coalesce(member_casual, '') IN ${missing_markers} THEN 'member_casual'
    END AS missing_column,
    CASE
        WHEN NOT regexp_full_match(started_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
            OR coalesce(year(try_cast(started_at[:10] AS DATE)), 0) < 1 THEN 'started_at'
        WHEN NOT regexp_full_match(ended_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
            OR coalesce(year(try_cast(ended_at[:10] AS DATE)), 0) < 1 THEN 'ended_at'
    END AS malformed_column
FROM extracts
