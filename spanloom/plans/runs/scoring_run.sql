WITH exported AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY posted_date DESC NULLS FIRST) AS row_no
    FROM {{export_comments}}
), ordered AS (
    SELECT *, [request_id, comment_unique_key] AS span_group,
           row_number() OVER (ORDER BY row_no, theme_start_token, theme_end_token) AS place
    FROM {{word_spans(exported)}}
), cleaned AS MATERIALIZED {{cleaned_spans(ordered)}},
settled AS MATERIALIZED {{settled_within_themes(cleaned)}}
SELECT request_id, run_date, comment_unique_key, posted_date, cleaned_comment, theme, theme_text,
       theme_start_char, theme_end_char, theme_start_token, theme_end_token, score, relevant,
       '2024-10-01' AS pattern_check_date, recommend, confidence
FROM {{classified_spans(settled)}}
