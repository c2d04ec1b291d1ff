WITH sides AS (
    SELECT true AS is_hit, comment_unique_key, theme, theme_text, theme_start_char, theme_end_char
    FROM {{filter_span_hits}} SEMI JOIN labelled_spans USING (comment_unique_key)
    UNION ALL
    SELECT DISTINCT false, comment_unique_key, theme, theme_text, theme_start_char, theme_end_char
    FROM labelled_spans
    WHERE COLUMNS('^theme') IS NOT NULL
), ordered AS MATERIALIZED (
    SELECT *, {comment: comment_unique_key, theme: theme} AS span_group,
           row_number() OVER () * if(is_hit, 1, -1) AS place
    FROM sides
), matches AS (
    SELECT DISTINCT unnest([a, b]) AS partner FROM {{overlapping_pairs(ordered)}} WHERE a * b < 0
)
SELECT theme, count(*) FILTER (is_hit) AS hits, count(*) FILTER (NOT is_hit) AS labels,
       count(partner) FILTER (is_hit) AS matched_hits,
       count(partner) FILTER (NOT is_hit) AS matched_labels,
       matched_hits / nullif(hits, 0) AS hit_precision,
       matched_labels / nullif(labels, 0) AS label_recall
FROM ordered LEFT JOIN matches ON partner = place
GROUP BY theme
