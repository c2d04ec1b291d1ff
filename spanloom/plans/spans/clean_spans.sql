WITH located AS {{with_comment(span_candidates)}}
SELECT span_id, theme_text, theme_start_char, theme_end_char, theme_start_token, theme_end_token,
       span_valid, relevant
FROM {{cleaned_spans(located)}}
