-- The versions of `tracked`, whose rows have a run_at and the structs `identity` and `checked`, over the `runs`.
WITH placed AS (SELECT tracked.*, runs.next_run FROM tracked JOIN runs USING (run_at)),
openings AS (
    SELECT *
    FROM placed n
    ANTI JOIN placed o ON o.identity = n.identity AND o.checked = n.checked AND o.next_run = n.run_at
),
endings AS (
    SELECT *
    FROM placed o
    ANTI JOIN placed n ON o.identity = n.identity AND o.checked = n.checked AND o.next_run = n.run_at
)
SELECT
    openings.* EXCLUDE (identity, checked, run_at, next_run),
    openings.run_at AS valid_from, endings.next_run AS valid_to
FROM openings JOIN endings ON endings.identity = openings.identity AND endings.run_at >= openings.run_at
QUALIFY endings.run_at = min(endings.run_at) OVER (PARTITION BY openings.identity, openings.run_at)
