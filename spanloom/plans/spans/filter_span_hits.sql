WITH passing_spans AS {{passing_candidates}}
SELECT * EXCLUDE (scored_at) FROM {{unexcluded_spans(passing_spans)}}
