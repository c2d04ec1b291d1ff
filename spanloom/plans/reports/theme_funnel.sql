SELECT c.theme, count(*) AS candidates,
       count(*) FILTER (p.span_id IS NULL) AS below_threshold,
       count(*) FILTER (p.span_id IS NOT NULL AND f.span_id IS NULL) AS excluded,
       count(f.span_id) FILTER (e.relevant = 0) AS with_emoji,
       count(*) FILTER (e.relevant = 1 AND f.relevant = 0) AS overlapped,
       count(*) FILTER (f.relevant = 1) AS relevant_spans
FROM span_candidates c
JOIN {{clean_spans}} e ON e.span_id = c.span_id
LEFT JOIN {{passing_candidates}} p ON p.span_id = c.span_id
LEFT JOIN {{finished_hits}} f ON f.span_id = c.span_id
GROUP BY c.theme
