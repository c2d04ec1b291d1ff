-- Each input row with each span that the word-weight models find in its cleaned_comment.
WITH tokens AS MATERIALIZED {{text_tokens($input)}},
weights AS (
    SELECT text_id, token_no, unnest(theme_weights, recursive := true)
    FROM tokens JOIN model_words ON word = {{lowered(token)}}
), runs AS (
    SELECT text_id, theme, token_no - back AS first_no, width, sum(weight) / width AS score
    FROM weights, (VALUES (1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)) shapes(width, back)
    GROUP BY text_id, theme, first_no, width
), kept AS MATERIALIZED (
    SELECT r.*, theme_ord, f.start_char, l.end_char
    FROM runs r
    JOIN theme_models USING (theme)
    JOIN tokens f ON f.text_id = r.text_id AND f.token_no = first_no
    JOIN tokens l ON l.text_id = r.text_id AND l.token_no = first_no + width - 1
    WHERE score >= coalesce(threshold, 0.5)
)
SELECT i.*, theme, cleaned_comment[start_char + 1:end_char] AS theme_text,
       start_char AS theme_start_char, end_char AS theme_end_char,
       first_no AS theme_start_token, first_no + width AS theme_end_token, score, theme_ord
FROM $input i JOIN kept ON text_id = md5(cleaned_comment)
