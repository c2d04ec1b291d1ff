-- Pairs of input spans in one span_group that meet and share a word, with their cosine's parts.
-- The input has place, a unique number in span order.
WITH plain AS (
    SELECT span_group, place, theme, theme_text, theme_start_char, theme_end_char,
           {{normalised(theme_text)}} AS normal
    FROM $input
), worded AS MATERIALIZED (
    SELECT *, {{word_list(normal)}} AS words, regexp_extract_all(normal, '[\pL\pN]{2,}') AS terms
    FROM plain
), counts AS MATERIALIZED (
    SELECT place, term, count(*) AS n
    FROM (SELECT place, unnest(terms) AS term FROM worded)
    GROUP BY ALL
), norms AS (
    SELECT place, sum(n * n) AS norm FROM counts GROUP BY place
), meeting AS MATERIALIZED (
    SELECT x.span_group, x.place AS a, y.place AS b, x.theme = y.theme AS same_theme,
           if(length(x.theme_text) >= length(y.theme_text), x.place, y.place) AS winner
    FROM worded x JOIN worded y ON x.span_group = y.span_group AND x.place < y.place
    WHERE x.theme_end_char >= y.theme_start_char AND y.theme_end_char >= x.theme_start_char
      AND list_has_any(x.words, y.words)
)
SELECT span_group, a, b, same_theme, winner, if(winner = a, b, a) AS loser,
       sum(ca.n * cb.n) AS dot, na.norm * nb.norm AS norms
FROM meeting
JOIN counts ca ON ca.place = a
LEFT JOIN counts cb ON cb.place = b AND cb.term = ca.term
JOIN norms na ON na.place = a
JOIN norms nb ON nb.place = b
GROUP BY ALL
