-- The scored spans of the input's upload records, which have file_path, record_no and group_key.
WITH ordered AS (
    SELECT *, if(group_key IS NULL, NULL, [file_path, group_key]) AS span_group, 'text' AS match_by,
           row_number() OVER (ORDER BY record_no, theme_ord, theme_start_token, theme_end_token)
               AS place
    FROM {{word_spans($input)}}
), cleaned AS MATERIALIZED {{cleaned_spans(ordered)}},
finished AS MATERIALIZED {{settled_within_themes(cleaned)}}
SELECT file_path, record_no, group_key, theme, theme_text, theme_start_char, theme_end_char,
       theme_start_token, theme_end_token, score, relevant
FROM {{settled_across_themes(finished)}}
