SELECT request_id, a.run_date, comment_unique_key, posted_date, cleaned_comment
FROM {{accept_run_requests}} a
JOIN run_requests asked USING (request_id)
JOIN {{comment_pairs}} p ON p.up_id = a.up_id
WHERE verdict = 'accepted'
  AND posted_date BETWEEN coalesce(asked.run_date, a.run_date - 6) AND a.run_date
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY posted_date DESC, comment_unique_key
) <= 10000
