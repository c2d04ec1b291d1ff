WITH hits AS {{filter_span_hits}},
ordered AS MATERIALIZED {{in_model_order(hits)}},
conflicts AS MATERIALIZED (
    SELECT w.comment_unique_key, w.theme AS winner_theme, l.theme AS loser_theme, w.theme_text
    FROM {{overlapping_pairs(ordered)}}
    JOIN ordered w ON w.place = winner
    JOIN ordered l ON l.place = loser
    WHERE NOT same_theme
)
SELECT winner_theme, loser_theme, count(*) AS pairs, count(DISTINCT comment_unique_key) AS comments,
       count(*) FILTER (label = winner_theme) AS votes_winner,
       count(*) FILTER (label = loser_theme) AS votes_loser,
       pairs - votes_winner - votes_loser AS votes_other
FROM conflicts LEFT JOIN {{text_votes(conflicts)}} USING (theme_text)
GROUP BY winner_theme, loser_theme
