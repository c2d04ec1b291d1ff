SELECT up_id, theme, count(DISTINCT comment_unique_key) AS comments, count(*) AS spans,
       count(*) FILTER (recommend = 'yes') AS yes_spans,
       count(*) FILTER (recommend = 'no') AS no_spans,
       count(*) FILTER (recommend = 'unsure') AS unsure_spans,
       (yes_spans - no_spans) / spans AS net_rate, avg(confidence) AS mean_confidence
FROM {{post_process_spans}}
WHERE recommend IS NOT NULL AND up_id IS NOT NULL
GROUP BY up_id, theme
