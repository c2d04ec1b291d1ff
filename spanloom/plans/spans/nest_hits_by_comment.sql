SELECT comment_unique_key, cleaned_comment, coalesce(spans, []) AS spans
FROM (SELECT DISTINCT * FROM cleaned_comments)
LEFT JOIN (
    SELECT comment_unique_key,
           list(struct_pack(span_id, theme, theme_text, theme_start_char, theme_end_char)
                ORDER BY theme_ord NULLS LAST, span_id) AS spans
    FROM {{filter_span_hits}} LEFT JOIN theme_models USING (theme)
    GROUP BY comment_unique_key
) USING (comment_unique_key)
