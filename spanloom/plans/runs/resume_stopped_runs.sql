WITH stopped AS (
    SELECT * FROM run_requests
    WHERE status IN ('TIMED_OUT', 'ABORTED') AND run_id <> '' AND up_id > 0
), exported AS (
    SELECT request_id, run_id, comment_unique_key, cleaned_comment
    FROM stopped JOIN {{comment_pairs}} USING (up_id)
    WHERE loaded_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY posted_date DESC NULLS FIRST, comment_unique_key
    ) <= 10000
), due AS MATERIALIZED (SELECT DISTINCT * FROM exported),
remaining AS MATERIALIZED (FROM due ANTI JOIN scored_log USING (run_id, comment_unique_key)),
scored AS MATERIALIZED {{scored_once(remaining)}}
SELECT request_id, run_id, due_comments, due_comments - resumed_comments AS done_comments,
       resumed_comments, spans, relevant_spans
FROM (
    SELECT request_id, run_id,
           (SELECT count(*) FROM due WHERE request_id = s.request_id) AS due_comments,
           (SELECT count(*) FROM remaining WHERE request_id = s.request_id) AS resumed_comments,
           (SELECT count(*) FROM scored WHERE request_id = s.request_id) AS spans,
           (SELECT count(*) FROM scored WHERE request_id = s.request_id AND relevant = 1)
               AS relevant_spans
    FROM stopped s
)
