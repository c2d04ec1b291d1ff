WITH ordered AS (SELECT *, 1 AS relevant FROM {{in_id_order(span_candidates)}})
SELECT span_id, comment_unique_key, theme, relevant FROM {{settled_within_themes(ordered)}}
