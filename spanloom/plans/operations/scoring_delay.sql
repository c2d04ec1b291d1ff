WITH delays AS (
    SELECT a.up_id, min(epoch_us(scored_at) - epoch_us(arrival)) / 3600e6 AS waited
    FROM (SELECT up_id, comment_unique_key, min(loaded_at) AS arrival FROM comment_facts
          GROUP BY ALL) a
    LEFT JOIN scored_log l
      ON l.up_id = a.up_id AND l.comment_unique_key = a.comment_unique_key AND scored_at >= arrival
    GROUP BY a.up_id, a.comment_unique_key
)
SELECT up_id, count(*) AS comments, count(waited) AS scored_comments,
       median(waited) AS median_hours, max(waited) AS max_hours
FROM delays
GROUP BY up_id
