SELECT comment_unique_key, up_id, posted_date::DATE AS posted_date, loaded_at, cleaned_comment
FROM comment_facts JOIN cleaned_comments USING (comment_unique_key)
WHERE cleaned_comment IS NOT NULL
