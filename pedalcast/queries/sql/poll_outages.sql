WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY poll_seq) AS n FROM (${judged_polls}))
SELECT
    poll_seq, place_id, lag(polled_at) OVER good AS last_good_at, polled_at AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(last_good_at)) // 1000000 AS gap_seconds,
    n - lag(n) OVER good - 1 AS rejected_polls
FROM numbered
WHERE reason IS NULL
WINDOW good AS (PARTITION BY place_id ORDER BY poll_seq)
QUALIFY recovered_at > last_good_at + INTERVAL 45 MINUTE
