SELECT up_id,
       (row_number() OVER (
           PARTITION BY up_id ORDER BY posted_date DESC NULLS FIRST, comment_unique_key
       ))::INT AS rn,
       comment_unique_key, posted_date, cleaned_comment
FROM {{comment_pairs}}
QUALIFY rn <= 20
