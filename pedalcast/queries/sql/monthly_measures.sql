count(*) AS total_rides,
count(*) FILTER (member_casual = 'member') AS member_rides,
count(*) FILTER (member_casual = 'casual') AS casual_rides,
count(*) FILTER (rideable_type = 'electric_bike') AS electric_bike_rides,
count(*) FILTER (rideable_type = 'docked_bike') AS docked_bike_rides,
count(*) FILTER (rideable_type = 'classic_bike') AS classic_bike_rides,
${average_duration} AS average_duration
