WITH started AS (
    SELECT requested_at::DATE AS day, status,
           (epoch_us(finished_at) - epoch_us(requested_at)) / 1e6 AS duration
    FROM run_requests
    WHERE status <> 'QUEUED'
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM started
)
SELECT day, count(status) AS runs, count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (status IN ('FAILED', 'TIMED_OUT', 'ABORTED')) AS failed,
       count(*) FILTER (duration > 4 * 3600) AS slow_runs,
       median(duration) FILTER (status = 'SUCCEEDED' AND duration >= 0) AS median_seconds
FROM calendar LEFT JOIN started USING (day)
GROUP BY day
