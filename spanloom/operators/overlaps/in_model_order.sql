SELECT s.*, comment_unique_key AS span_group,
       row_number() OVER (ORDER BY m.theme_ord NULLS LAST, span_id) AS place
FROM $input s LEFT JOIN theme_models m USING (theme)
