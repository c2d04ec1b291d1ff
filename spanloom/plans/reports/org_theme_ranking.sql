WITH shares AS (
    SELECT up_id, m.theme, count(*) AS comments, count(c.theme) AS themed_comments,
           count(c.theme) / count(*) AS share
    FROM (SELECT DISTINCT up_id, comment_unique_key FROM comment_facts) f
    JOIN theme_models m ON true
    LEFT JOIN {{comment_themes}} c
      ON c.comment_unique_key = f.comment_unique_key AND c.theme = m.theme
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY theme ORDER BY share DESC) AS share_rank,
       sum(themed_comments) OVER (PARTITION BY theme) / sum(comments) OVER (PARTITION BY theme)
           AS overall_share
FROM shares
