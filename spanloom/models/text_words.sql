-- Each distinct theme_text of the input with each of its known words, or with nulls.
WITH distinct_texts AS (SELECT DISTINCT theme_text FROM $input),
known AS (
    SELECT theme_text, model_words.*
    FROM (SELECT theme_text, unnest({{token_list(theme_text)}}) AS token FROM distinct_texts)
    JOIN model_words ON word = {{lowered(token)}}
)
SELECT * FROM distinct_texts LEFT JOIN known USING (theme_text)
