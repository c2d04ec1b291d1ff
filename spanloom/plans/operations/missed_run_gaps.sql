WITH gaps AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY up_id ORDER BY gap_start) AS next_run,
           coalesce(next_run, (SELECT max(requested_at)::DATE FROM run_requests)) AS gap_end
    FROM (SELECT DISTINCT up_id, requested_at::DATE AS gap_start
          FROM run_requests WHERE status = 'SUCCEEDED' AND up_id > 0)
)
SELECT g.up_id, gap_start, gap_end, (gap_end - gap_start)::INT AS gap_days,
       next_run IS NULL AS still_open, count(DISTINCT comment_unique_key) AS comments_loaded
FROM gaps g
LEFT JOIN comment_facts f
  ON f.up_id = g.up_id AND loaded_at::DATE > gap_start AND loaded_at::DATE <= gap_end
WHERE gap_end - gap_start > 30
GROUP BY ALL
