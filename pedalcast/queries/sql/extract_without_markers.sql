WITH texts AS (SELECT COLUMNS(*)::VARCHAR FROM rides_raw)
SELECT * REPLACE (
    start_lat::DOUBLE AS start_lat, start_lng::DOUBLE AS start_lng,
    end_lat::DOUBLE AS end_lat, end_lng::DOUBLE AS end_lng,
    place_id::BIGINT AS place_id, file_month::BIGINT AS file_month
)
FROM (SELECT if(COLUMNS(*) IN ${missing_markers}, NULL, COLUMNS(*)) FROM texts)
