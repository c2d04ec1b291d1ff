WITH comments AS (SELECT DISTINCT * FROM cleaned_comments)
SELECT * EXCLUDE (cleaned_comment, theme_ord) FROM {{word_spans(comments)}}
