WITH asked AS (
    SELECT DISTINCT up_id, comment_unique_key
    FROM comment_facts
    WHERE up_id IN (SELECT up_id FROM {{accept_run_requests}} WHERE verdict = 'accepted')
)
SELECT asked.up_id, comment_unique_key, count(DISTINCT run_id) AS scoring_runs,
       last(run_id ORDER BY scored_at, run_id) AS last_run_id, max(scored_at) AS last_scored_at
FROM asked LEFT JOIN scored_log USING (comment_unique_key)
GROUP BY ALL
