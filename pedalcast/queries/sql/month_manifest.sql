WITH months AS (
    SELECT place_id, archive_prefix, first_month, unnest(generate_series(first_month, last_month))::INT AS file_month
    FROM places
    WHERE archive_prefix IS NOT NULL
        AND first_month BETWEEN 100001 AND 999912 AND first_month % 100 BETWEEN 1 AND 12
        AND last_month BETWEEN 100001 AND 999912 AND last_month % 100 BETWEEN 1 AND 12
),
members AS (
    SELECT
        place_id, file_month,
        concat_ws(
            '-', archive_prefix, file_month, if(file_month = 202207, 'bikshare', 'bikeshare'), 'tripdata.csv'
        ) AS member_name
    FROM months
    WHERE file_month % 100 BETWEEN 1 AND 12 AND (file_month < 202411 OR first_month > 202411)
)
SELECT place_id, file_month, member_name || '.zip' AS archive_name, member_name FROM members
