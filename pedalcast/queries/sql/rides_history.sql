WITH runs AS (${ride_runs}), tracked AS (${tracked_rides})
SELECT * FROM (${versions})
