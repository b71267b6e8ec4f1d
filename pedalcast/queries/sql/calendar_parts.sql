year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, hour(date)::INT AS hour
