SELECT year, month, total_rides FROM (${ride_monthly_summary})
