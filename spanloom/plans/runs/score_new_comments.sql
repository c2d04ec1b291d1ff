WITH due AS MATERIALIZED (
    SELECT min(request_id) AS request_id, comment_unique_key, cleaned_comment
    FROM {{accept_run_requests}} JOIN {{comment_pairs}} USING (up_id)
    WHERE verdict = 'accepted'
      AND comment_unique_key NOT IN (SELECT comment_unique_key FROM scored_log)
    GROUP BY ALL
)
SELECT * FROM {{scored_once(due)}}
