SELECT output_id, i::INT AS position, comment_unique_key, theme, unnest(spans[i + 1]),
       scores[i + 1]::DOUBLE AS score, scores[i + 1]::DOUBLE >= coalesce(threshold, 0.5) AS passes
FROM (
    SELECT *, unnest(range(least(len(spans), len(scores)))) AS i
    FROM retrained_outputs
    WHERE spans IS NOT NULL AND scores IS NOT NULL
)
LEFT JOIN theme_models USING (theme)
