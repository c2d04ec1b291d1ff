WITH RECURSIVE ordered AS {{in_id_order(span_candidates)}},
defeats AS MATERIALIZED (SELECT * FROM {{overlapping_pairs(ordered)}} WHERE same_theme),
parents AS MATERIALIZED (
    SELECT loser, first(winner ORDER BY length(theme_text) DESC, winner) AS parent
    FROM defeats JOIN span_candidates ON span_id = winner
    GROUP BY loser
), chains AS (
    SELECT loser AS span_id, parent AS beaten_by, parent AS survivor_id, 1 AS hops FROM parents
    UNION ALL
    SELECT span_id, beaten_by, parent, hops + 1 FROM chains JOIN parents ON loser = survivor_id
)
SELECT chains.*, winner IS NOT NULL AS overlaps_survivor
FROM chains LEFT JOIN defeats ON loser = span_id AND winner = survivor_id
WHERE survivor_id NOT IN (SELECT loser FROM parents)
