SELECT year, month, average_duration FROM (${ride_monthly_summary})
