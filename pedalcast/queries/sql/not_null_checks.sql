WITH summary AS (${ride_monthly_summary}),
comfort AS (${weather_comfort}),
checks (table_name, column_name, n_rows, filled) AS (
    SELECT 'ride_monthly_summary', 'year', count(*), count(year) FROM summary
    UNION ALL SELECT 'ride_monthly_summary', 'month', count(*), count(month) FROM summary
    UNION ALL SELECT 'weather_comfort', 'date', count(*), count(date) FROM comfort
    UNION ALL SELECT 'weather_comfort', 'comfort_index', count(*), count(comfort_index) FROM comfort
)
SELECT table_name, column_name, n_rows, n_rows - filled AS failures, n_rows = filled AS passed FROM checks
