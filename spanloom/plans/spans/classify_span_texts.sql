SELECT *
FROM (SELECT DISTINCT theme_text FROM span_candidates)
LEFT JOIN {{text_categories(span_candidates)}} USING (theme_text)
