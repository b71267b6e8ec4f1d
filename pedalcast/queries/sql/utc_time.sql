-- `local_time` in `zone` as UTC. It keeps the offset of a day earlier unless only the offset of a day later fits it.
(
    SELECT
        if(
            timezone(
                zone, timezone('UTC', earlier)
            ) <> local_time AND timezone(zone, timezone('UTC', later)) = local_time,
            later, earlier
        )
    FROM (
        SELECT
            timezone('UTC', timezone(zone, local_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS earlier,
            timezone('UTC', timezone(zone, local_time + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS later
    )
)
