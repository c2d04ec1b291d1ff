WITH finished AS MATERIALIZED (SELECT *, 'text' AS match_by FROM {{finished_hits}}),
settled AS MATERIALIZED {{settled_across_themes(finished)}}
SELECT span_id, comment_unique_key, up_id, theme, theme_text, theme_start_char, theme_end_char,
       theme_start_token, theme_end_token, score, relevant, '2024-10-01' AS pattern_check_date,
       recommend, confidence
FROM {{classified_spans(settled)}}
