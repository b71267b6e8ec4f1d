SELECT year, month, member_rides, casual_rides FROM (${ride_monthly_summary})
