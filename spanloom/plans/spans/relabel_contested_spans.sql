WITH ordered AS MATERIALIZED (
    SELECT *, theme AS original_theme, 1 AS relevant, 'theme' AS match_by
    FROM {{in_model_order(span_candidates)}}
)
SELECT span_id, comment_unique_key, original_theme, theme, relevant
FROM {{settled_across_themes(ordered)}}
