WITH plain_spans AS (
    SELECT *, {{normalised(theme_text)}} AS normal FROM {{finished_hits}} WHERE relevant = 1
), counted AS (
    SELECT theme, array_to_string({{word_list(normal)}}, ' ') AS phrase,
           count(DISTINCT comment_unique_key) AS comments, count(*) AS spans
    FROM plain_spans
    GROUP BY ALL
)
SELECT theme, (row_number() OVER (PARTITION BY theme ORDER BY comments DESC, phrase))::INT
           AS position,
       phrase, comments, spans
FROM counted
WHERE phrase <> ''
QUALIFY position <= 20
