WITH hits AS MATERIALIZED {{filter_span_hits}},
ordered AS {{in_id_order(hits)}}
SELECT theme, pct::INT AS cutoff_pct, count(DISTINCT span_id) AS hits, count(loser) AS pairs,
       count(DISTINCT loser) AS dropped
FROM hits
JOIN range(50, 100, 10) cutoffs(pct) ON true
LEFT JOIN {{similar_pairs(ordered)}}
  ON loser = span_id AND same_theme AND 10000 * dot * dot > pct * pct * norms
GROUP BY theme, pct
