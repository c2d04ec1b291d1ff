SELECT * FROM {{text_votes(span_candidates)}}
