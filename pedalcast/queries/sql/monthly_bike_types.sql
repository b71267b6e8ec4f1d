SELECT year, month, electric_bike_rides, docked_bike_rides, classic_bike_rides FROM (${ride_monthly_summary})
