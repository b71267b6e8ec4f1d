SELECT DISTINCT
    place_id, file_month,
    concat_ws(
        '-', archive_prefix, file_month, if(file_month = 202207, 'bikshare', 'bikeshare'), 'tripdata.csv.zip'
    ) AS archive_name
FROM rides_raw JOIN places USING (place_id)
WHERE archive_prefix IS NOT NULL
