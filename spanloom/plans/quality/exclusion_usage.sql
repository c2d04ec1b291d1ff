SELECT entry, list_lines, count(span_id) AS removed_spans,
       count(DISTINCT comment_unique_key) AS comments, count(DISTINCT theme) AS themes
FROM (SELECT entry, count(*) AS list_lines FROM {{exclusion_entries}} GROUP BY entry)
LEFT JOIN {{passing_candidates}} ON entry = {{lowered(theme_text)}}
GROUP BY ALL
