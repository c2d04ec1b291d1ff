WITH ordered AS {{in_id_order(span_candidates)}}
SELECT a AS span_id_a, b AS span_id_b, span_group AS comment_unique_key, same_theme,
       dot / sqrt(norms) AS cosine
FROM {{overlapping_pairs(ordered)}}
