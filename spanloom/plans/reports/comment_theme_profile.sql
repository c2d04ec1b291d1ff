SELECT comment_unique_key, count(span_id) AS spans,
       count(*) FILTER (relevant = 1) AS relevant_spans,
       coalesce(list(DISTINCT theme ORDER BY theme) FILTER (relevant = 1), []) AS themes,
       first(theme ORDER BY score DESC, span_id) FILTER (relevant = 1) AS top_theme,
       max(score) FILTER (relevant = 1) AS top_score
FROM (SELECT DISTINCT comment_unique_key FROM cleaned_comments)
LEFT JOIN {{finished_hits}} USING (comment_unique_key)
GROUP BY comment_unique_key
