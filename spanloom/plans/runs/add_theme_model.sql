WITH comments AS (SELECT DISTINCT * FROM cleaned_comments),
all_spans AS MATERIALIZED {{word_spans(comments)}},
older_spans AS (FROM all_spans WHERE theme_ord < (SELECT max(theme_ord) FROM theme_models)),
without_theme AS MATERIALIZED {{fully_scored(older_spans)}},
with_theme AS MATERIALIZED {{fully_scored(all_spans)}}
SELECT comment_unique_key, original_theme, theme_start_token, theme_end_token,
       if(b.theme IS NULL, 'added', 'updated') AS change,
       b.theme AS previous_theme, b.relevant AS previous_relevant, a.theme, a.theme_text,
       a.theme_start_char, a.theme_end_char, a.score, a.relevant, a.recommend, a.confidence
FROM with_theme a
LEFT JOIN without_theme b
    USING (comment_unique_key, original_theme, theme_start_token, theme_end_token)
WHERE a.theme IS DISTINCT FROM b.theme OR a.relevant <> b.relevant
