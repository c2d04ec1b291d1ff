WITH logged AS (SELECT DISTINCT run_id, comment_unique_key FROM scored_log)
SELECT run_id, theme, run_comments, coalesce(comments, 0) AS comments, coalesce(spans, 0) AS spans,
       coalesce(relevant_spans, 0) AS relevant_spans, mean_score
FROM (SELECT run_id, count(*) AS run_comments FROM logged GROUP BY run_id)
LEFT JOIN (
    SELECT run_id, theme, count(DISTINCT comment_unique_key) AS comments, count(*) AS spans,
           count(*) FILTER (relevant = 1) AS relevant_spans, avg(score) AS mean_score
    FROM logged JOIN {{finished_hits}} USING (comment_unique_key)
    GROUP BY ALL
) USING (run_id)
