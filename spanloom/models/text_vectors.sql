SELECT theme_text, known_tokens, list(mean ORDER BY i) AS embedding
FROM (
    SELECT theme_text, i, count(word)::INT AS known_tokens,
           coalesce(sum(embedding[i]::DOUBLE) / count(word), 0) AS mean
    FROM {{text_words($input)}}, range(1, 17) positions(i)
    GROUP BY ALL
)
GROUP BY ALL
