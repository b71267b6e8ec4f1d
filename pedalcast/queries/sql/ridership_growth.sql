WITH counts AS (
    SELECT place_id, date_trunc('month', started_at) AS period, count(*) AS rides FROM (${rides_clean}) GROUP BY ALL
),
calendar AS (
    SELECT place_id, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period
    FROM counts
    GROUP BY place_id
)
SELECT
    c.place_id, year(c.period)::INT AS year, month(c.period)::INT AS month,
    coalesce(this.rides, 0) AS total_rides,
    total_rides / month_ago.rides - 1 AS month_growth,
    total_rides / year_ago.rides - 1 AS year_growth,
    (sum(total_rides) OVER (PARTITION BY c.place_id, year(c.period) ORDER BY c.period))::BIGINT AS year_to_date_rides
FROM calendar c
LEFT JOIN counts this ON this.place_id = c.place_id AND this.period = c.period
LEFT JOIN counts month_ago ON month_ago.place_id = c.place_id AND month_ago.period = c.period - INTERVAL 1 MONTH
LEFT JOIN counts year_ago ON year_ago.place_id = c.place_id AND year_ago.period = c.period - INTERVAL 12 MONTH
