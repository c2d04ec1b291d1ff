-- What is clustered: the vector of each comment that has a known word but no hit.
WITH unthemed AS (
    SELECT DISTINCT comment_unique_key, cleaned_comment AS theme_text
    FROM cleaned_comments ANTI JOIN {{filter_span_hits}} USING (comment_unique_key)
)
SELECT comment_unique_key, embedding
FROM unthemed JOIN {{text_vectors(unthemed)}} USING (theme_text)
WHERE known_tokens > 0
