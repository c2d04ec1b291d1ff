SELECT * FROM {{text_vectors(span_candidates)}}
