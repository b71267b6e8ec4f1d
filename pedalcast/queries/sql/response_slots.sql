-- Each slot of the valid `responses`, with NaN as null.
SELECT *, temp IS NOT NULL AND temp_feel IS NOT NULL AND humidity IS NOT NULL AND rain IS NOT NULL AS complete
FROM (
    SELECT
        payload_id, place_id, run_at,
        make_timestamp((time_start + unnest(range(len(variables[1]))) * interval_seconds) * 1000000) AS date,
        nullif(unnest(variables[1]), 'NaN'::DOUBLE) AS temp,
        nullif(unnest(variables[3]), 'NaN'::DOUBLE) AS temp_feel,
        nullif(unnest(variables[2]), 'NaN'::DOUBLE) AS humidity,
        nullif(unnest(variables[4]), 'NaN'::DOUBLE) AS rain
    FROM (${judged_payloads})
    WHERE status = 'valid'
)
