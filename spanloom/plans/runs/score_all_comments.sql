WITH comments AS (SELECT DISTINCT * FROM cleaned_comments),
found_spans AS {{word_spans(comments)}}
SELECT comment_unique_key, theme, theme_text, theme_start_char, theme_end_char, theme_start_token,
       theme_end_token, score, relevant, '2024-10-01' AS pattern_check_date, recommend, confidence
FROM {{fully_scored(found_spans)}}
