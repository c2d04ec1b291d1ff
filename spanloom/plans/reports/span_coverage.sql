WITH covered AS (
    SELECT DISTINCT h.comment_unique_key, unnest(range(theme_start_char, theme_end_char)) AS i,
           true AS inside
    FROM {{filter_span_hits}} h JOIN {{validate_spans}} USING (span_id)
    WHERE verdict = 'valid'
), characters AS (
    SELECT comment_unique_key, inside,
           i - row_number() OVER (PARTITION BY comment_unique_key, inside ORDER BY i) AS run
    FROM (SELECT DISTINCT comment_unique_key, unnest(range(length(cleaned_comment))) AS i
          FROM cleaned_comments)
    LEFT JOIN covered USING (comment_unique_key, i)
)
SELECT comment_unique_key, sum(n)::INT AS text_chars,
       coalesce(sum(n) FILTER (inside), 0)::INT AS covered_chars, count(inside)::INT AS stretches,
       coalesce(max(n) FILTER (inside IS NULL), 0)::INT AS longest_gap
FROM (SELECT *, count(*) AS n FROM characters GROUP BY ALL)
GROUP BY comment_unique_key
