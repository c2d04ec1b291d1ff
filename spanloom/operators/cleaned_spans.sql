-- The input spans, which carry their cleaned_comment, tidied and with span_valid and relevant.
WITH checked AS (
    SELECT *, coalesce(
        theme_start_char BETWEEN 0 AND theme_end_char
        AND theme_end_char <= length(cleaned_comment)
        AND cleaned_comment[theme_start_char + 1:theme_end_char] = theme_text, false
    ) AS span_valid
    FROM $input
), shortened AS (
    SELECT *, theme_start_char + length(regexp_replace(
        theme_text, '["-/:->@\[-`{-~\pZ\t-\r\x1c-\x1f\x85]+$', ''
    )) AS short_end
    FROM checked
), moved AS (
    SELECT *, (short_end + (cleaned_comment[short_end + 1] IN ('!', '?'))::INT)::INT AS new_end
    FROM shortened
)
SELECT * EXCLUDE (short_end, new_end) REPLACE (
           if(span_valid, cleaned_comment[theme_start_char + 1:new_end], theme_text) AS theme_text,
           if(span_valid, new_end, theme_end_char) AS theme_end_char
       ),
       (NOT regexp_matches(moved.theme_text, '[$emoji]'))::INT AS relevant
FROM moved
