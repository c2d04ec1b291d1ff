SELECT request_id, run_date, comment_unique_key, posted_date, cleaned_comment
FROM {{accept_run_requests}} JOIN {{comment_pairs}} USING (up_id)
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY posted_date DESC NULLS FIRST, comment_unique_key
) <= 10000
