SELECT c.* REPLACE (c.score::DOUBLE AS score)
FROM span_candidates c LEFT JOIN theme_models m USING (theme)
WHERE c.score::DOUBLE >= coalesce(m.threshold, 0.5)
