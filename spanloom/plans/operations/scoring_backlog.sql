WITH scorable AS (
    SELECT comment_unique_key, count(DISTINCT run_id) AS runs
    FROM cleaned_comments LEFT JOIN scored_log USING (comment_unique_key)
    WHERE cleaned_comment IS NOT NULL
    GROUP BY comment_unique_key
)
SELECT up_id, count(DISTINCT comment_unique_key) FILTER (runs >= 0) AS comments,
       count(DISTINCT comment_unique_key) FILTER (runs > 0) AS already_scored,
       count(DISTINCT comment_unique_key) FILTER (runs = 0) AS to_score,
       count(DISTINCT comment_unique_key) FILTER (runs > 1) AS scored_repeatedly,
       min(posted_date::DATE) FILTER (runs = 0) AS oldest_waiting
FROM comment_facts LEFT JOIN scorable USING (comment_unique_key)
GROUP BY up_id
