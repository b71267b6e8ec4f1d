WITH responses AS (SELECT *, NULL AS run_at FROM hourly_payloads),
filled AS (SELECT payload_id, count(*) AS slots FROM (${response_slots}) WHERE complete GROUP BY ALL)
SELECT
    payload_id, place_id, status, grid_slots,
    if(status = 'valid', coalesce(slots, 0), NULL) AS complete_slots,
    CASE WHEN NOT isnan(abs(r.latitude) + abs(r.longitude) + abs(p.latitude) + abs(p.longitude))
        THEN abs(r.latitude - p.latitude) > 0.5 OR abs(r.longitude - p.longitude) > 0.5
    END AS wrong_position
FROM (${judged_payloads}) r LEFT JOIN filled USING (payload_id) LEFT JOIN places p USING (place_id)
