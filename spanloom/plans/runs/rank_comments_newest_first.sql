SELECT row_number() OVER (ORDER BY posted_date DESC NULLS FIRST, comment_unique_key, up_id) AS rn,
       (rn - 1) // 10000 + 1 AS batch_no, comment_unique_key, up_id, posted_date
FROM {{comment_pairs}}
