WITH examples AS (
    SELECT theme, theme_text FROM labelled_spans WHERE theme IS NOT NULL AND theme_text IS NOT NULL
), predictions AS (
    SELECT theme_text, k, voter.label
    FROM (
        SELECT theme_text, k, unnest(neighbours[1:k]) AS voter
        FROM {{text_neighbours(examples)}}, (VALUES (1), (3), (5), (9), (15)) choices(k)
    )
    GROUP BY theme_text, k, voter.label
    QUALIFY row_number() OVER (PARTITION BY theme_text, k ORDER BY count(*) DESC, voter.label) = 1
)
SELECT k, theme, sum(n)::BIGINT AS examples, sum(if(label = theme, n, 0))::BIGINT AS correct,
       correct / sum(n) AS accuracy,
       first(label ORDER BY n DESC, label) FILTER (label <> theme) AS confused_with
FROM (SELECT k, theme, label, count(*) AS n FROM examples JOIN predictions USING (theme_text)
      GROUP BY ALL)
GROUP BY k, theme
