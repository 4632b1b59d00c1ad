WITH runs AS (
    SELECT feed_id, run_ts, bool_or(fetch_error IS NULL AND body IS NOT NULL) AS succeeded
    FROM payloads
    GROUP BY ALL
)
SELECT feed_id, min(run_ts) AS first_failed, max(run_ts) AS last_failed, count(*) AS failed_runs,
       last(next_run ORDER BY run_ts) AS recovered_at
FROM (
    SELECT *, lead(run_ts) OVER history AS next_run, sum(succeeded::INT) OVER history AS streak
    FROM runs
    WINDOW history AS (PARTITION BY feed_id ORDER BY run_ts)
)
WHERE NOT succeeded
GROUP BY feed_id, streak
