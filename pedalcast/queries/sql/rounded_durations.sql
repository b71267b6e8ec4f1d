SELECT ride_id, (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS minutes, duration FROM (${rides_clean})
