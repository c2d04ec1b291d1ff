WITH firsts AS (
    SELECT * FROM {{finished_hits}}
    WHERE relevant = 1 AND span_valid AND theme_text <> '' AND up_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY up_id, theme, comment_unique_key ORDER BY score DESC, span_id
    ) = 1
)
SELECT up_id, theme,
       (row_number() OVER (PARTITION BY up_id, theme ORDER BY score DESC, span_id))::INT
           AS position,
       span_id, comment_unique_key, theme_text, score,
       cleaned_comment[greatest(theme_start_char - 40, 0) + 1:theme_end_char + 40] AS context
FROM firsts
QUALIFY position <= 3
