SELECT request_id, run_date, comment_unique_key, f.posted_date::DATE AS posted_date, cleaned_comment
FROM {{accept_run_requests}}
JOIN comment_facts f USING (up_id)
JOIN cleaned_comments USING (comment_unique_key)
WHERE verdict = 'accepted' AND cleaned_comment IS NOT NULL
  AND loaded_at > f.posted_date + INTERVAL 7 DAYS
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY f.posted_date::DATE DESC, comment_unique_key
) <= 10000
