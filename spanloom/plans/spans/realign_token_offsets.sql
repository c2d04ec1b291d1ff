SELECT s.span_id, min(token_no) AS start_token, max(token_no) + 1 AS end_token,
       NOT coalesce(start_token = s.theme_start_token AND end_token = s.theme_end_token, false)
           AS stale
FROM {{clean_spans}} s
JOIN span_candidates c USING (span_id)
LEFT JOIN {{tokenize_comments}} t ON t.comment_unique_key = c.comment_unique_key
      AND least(end_char, s.theme_end_char) > greatest(start_char, s.theme_start_char)
WHERE span_valid
GROUP BY s.span_id, s.theme_start_token, s.theme_end_token
