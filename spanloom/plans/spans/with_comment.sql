SELECT * FROM $input LEFT JOIN (SELECT DISTINCT * FROM cleaned_comments) USING (comment_unique_key)
