WITH accepted AS MATERIALIZED (FROM {{accept_run_requests}} WHERE verdict = 'accepted'),
asked AS (
    SELECT DISTINCT request_id, comment_unique_key, cleaned_comment
    FROM accepted JOIN {{comment_pairs}} USING (up_id)
), logged AS (
    SELECT comment_unique_key, first(run_id ORDER BY scored_at DESC, run_id DESC) AS holder_run_id
    FROM scored_log
    GROUP BY ALL
), held AS MATERIALIZED (
    SELECT *, if(holder_run_id IS NULL, min(request_id) OVER (PARTITION BY comment_unique_key), NULL)
                  AS holder_request_id
    FROM asked LEFT JOIN logged USING (comment_unique_key)
), due AS MATERIALIZED (FROM held WHERE request_id = holder_request_id),
found_spans AS {{word_spans(due)}},
counted(request_id, holder_run_id, holder_request_id, is_comment, is_span, relevant) AS (
    SELECT request_id, holder_run_id, holder_request_id, 1, 0, 0 FROM held
    UNION ALL SELECT request_id, NULL, request_id, 0, 1, relevant FROM {{fully_scored(found_spans)}}
    UNION ALL SELECT request_id, NULL, request_id, 0, 0, 0 FROM accepted
)
SELECT request_id,
       CASE WHEN holder_run_id IS NOT NULL THEN 'log'
            WHEN holder_request_id = request_id THEN 'new' ELSE 'earlier_request' END AS source,
       holder_run_id, holder_request_id, sum(is_comment)::BIGINT AS comments,
       sum(is_span)::BIGINT AS rows_written, sum(relevant)::BIGINT AS relevant_rows
FROM counted
GROUP BY request_id, holder_run_id, holder_request_id
