-- The tokens of each distinct cleaned_comment of the input.
WITH split AS (
    SELECT cleaned_comment, regexp_extract_all(cleaned_comment, '(?s)[\pL\pN_]+|.') AS parts
    FROM (SELECT DISTINCT cleaned_comment FROM $input)
), parts AS (
    SELECT md5(cleaned_comment) AS text_id, unnest(parts) AS token,
           generate_subscripts(parts, 1) AS part_no
    FROM split
), placed AS (
    SELECT *, (sum(length(token)) OVER (PARTITION BY text_id ORDER BY part_no))::INT AS end_char
    FROM parts
)
SELECT text_id, (row_number() OVER (PARTITION BY text_id ORDER BY part_no) - 1)::INT AS token_no,
       token, (end_char - length(token))::INT AS start_char, end_char
FROM placed
WHERE len({{word_list(token)}}) > 0
