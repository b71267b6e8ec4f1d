WITH responses AS (SELECT * FROM hourly_reloads),
invalid AS (SELECT place_id, run_at FROM (${judged_payloads}) WHERE status <> 'valid')
SELECT * FROM (${hours_by_run}) ANTI JOIN invalid USING (place_id, run_at)
QUALIFY run_at = max(run_at) OVER (PARTITION BY place_id)
