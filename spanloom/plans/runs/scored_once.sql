-- The cleaned and settled spans of input comments that have one row per request.
WITH ordered AS (
    SELECT *, [request_id, comment_unique_key] AS span_group,
           row_number() OVER (ORDER BY theme_start_token, theme_end_token) AS place
    FROM {{word_spans($input)}}
), cleaned AS MATERIALIZED {{cleaned_spans(ordered)}}
SELECT request_id, comment_unique_key, theme, theme_text, theme_start_char, theme_end_char,
       theme_start_token, theme_end_token, score, relevant
FROM {{settled_within_themes(cleaned)}}
