SELECT DISTINCT comment_unique_key, theme FROM {{filter_span_hits}}
