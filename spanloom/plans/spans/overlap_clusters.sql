WITH RECURSIVE listed AS MATERIALIZED {{overlap_pairs}},
links AS MATERIALIZED (
    SELECT span_id_a AS here, span_id_b AS there FROM listed
    UNION ALL
    SELECT span_id_b, span_id_a FROM listed
), reachable AS (
    SELECT span_id, span_id AS other FROM span_candidates
    UNION
    SELECT span_id, there FROM reachable JOIN links ON here = other
)
SELECT span_id, cluster_id, count(*) OVER members AS cluster_spans,
       (count(DISTINCT theme) OVER members)::INT AS cluster_themes,
       min(theme_start_char) OVER members AS cluster_start,
       max(theme_end_char) OVER members AS cluster_end
FROM (SELECT span_id, min(other) AS cluster_id FROM reachable GROUP BY span_id)
JOIN span_candidates USING (span_id)
WINDOW members AS (PARTITION BY cluster_id)
