WITH sides AS (
    SELECT theme, coalesce(old_ranges, []) AS o, coalesce(new_ranges, []) AS n
    FROM {{latest_outputs}}
    LEFT JOIN (
        SELECT comment_unique_key, theme,
               list(DISTINCT [theme_start_char, theme_end_char]) AS old_ranges
        FROM {{passing_candidates}} GROUP BY ALL
    ) USING (comment_unique_key, theme)
    LEFT JOIN (
        SELECT output_id, list(DISTINCT [theme_start_char, theme_end_char]) AS new_ranges
        FROM {{flatten_model_outputs}} WHERE passes GROUP BY ALL
    ) USING (output_id)
)
SELECT theme, count(*) AS comments,
       count(*) FILTER (len(o) > 0 AND len(n) > 0) AS both_found,
       count(*) FILTER (len(o) > 0 AND len(n) = 0) AS only_old,
       count(*) FILTER (len(o) = 0 AND len(n) > 0) AS only_new,
       count(*) FILTER (len(o) = 0 AND len(n) = 0) AS neither,
       sum(len(list_intersect(o, n)))::BIGINT AS ranges_kept,
       sum(len(o))::BIGINT - ranges_kept AS ranges_lost,
       sum(len(n))::BIGINT - ranges_kept AS ranges_gained
FROM sides
GROUP BY theme
