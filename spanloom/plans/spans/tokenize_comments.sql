SELECT comment_unique_key, token_no, token, start_char, end_char
FROM (SELECT DISTINCT comment_unique_key, md5(cleaned_comment) AS text_id FROM cleaned_comments)
JOIN {{text_tokens(cleaned_comments)}} USING (text_id)
