-- The input spans, of comments that have one row each, after every step of scoring.
WITH ordered AS (
    SELECT *, theme AS original_theme, comment_unique_key AS span_group, 'text' AS match_by,
           row_number() OVER (ORDER BY theme_ord, theme_start_token, theme_end_token) AS place
    FROM $input
), hits AS {{unexcluded_spans(ordered)}},
cleaned AS MATERIALIZED {{cleaned_spans(hits)}},
finished AS MATERIALIZED {{settled_within_themes(cleaned)}},
settled AS MATERIALIZED {{settled_across_themes(finished)}}
FROM {{classified_spans(settled)}}
