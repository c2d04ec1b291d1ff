SELECT theme, pct::INT AS threshold_pct, count(*) FILTER (score::DOUBLE >= pct / 100) AS spans,
       count(DISTINCT comment_unique_key) FILTER (score::DOUBLE >= pct / 100) AS comments,
       spans / count(*) AS kept_share
FROM span_candidates, range(5, 100, 5) thresholds(pct)
GROUP BY theme, pct
