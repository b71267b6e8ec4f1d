-- Each row of `responses` with the length of its grid and its status.
SELECT
    *,
    CASE WHEN interval_seconds > 0 AND time_start IS NOT NULL AND time_end IS NOT NULL
        THEN greatest(0, (time_end::HUGEINT - time_start + interval_seconds - 1) // interval_seconds)::BIGINT
    END AS grid_slots,
    CASE
        WHEN grid_slots IS NULL THEN 'bad_grid'
        WHEN variables[1] IS NULL OR variables[2] IS NULL OR variables[3] IS NULL OR variables[4] IS NULL
            THEN 'missing_series'
        WHEN len(variables[1]) <> grid_slots OR len(variables[2]) <> grid_slots
            OR len(variables[3]) <> grid_slots OR len(variables[4]) <> grid_slots THEN 'length_mismatch'
        ELSE 'valid'
    END AS status
FROM responses
