-- The hits, cleaned and settled within their themes, with their comment and span_valid.
WITH hits AS {{filter_span_hits}},
located AS {{with_comment(hits)}},
ordered AS {{in_model_order(located)}},
cleaned AS MATERIALIZED {{cleaned_spans(ordered)}}
SELECT * FROM {{settled_within_themes(cleaned)}}
