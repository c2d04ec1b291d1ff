WITH members AS (
    SELECT DISTINCT up_id, date_trunc('month', posted_date)::DATE AS month, comment_unique_key
    FROM comment_facts
    WHERE posted_date IS NOT NULL
), sizes AS (
    SELECT up_id, month, count(*) AS comments FROM members GROUP BY ALL
), themed AS (
    SELECT up_id, month, theme, count(*) AS n
    FROM members JOIN {{comment_themes}} USING (comment_unique_key)
    GROUP BY ALL
)
SELECT t.up_id, t.month, t.theme, s.comments, t.n AS themed_comments, t.n / s.comments AS share,
       coalesce(pt.n, 0) / ps.comments AS previous_share
FROM themed t
JOIN sizes s ON s.up_id = t.up_id AND s.month = t.month
LEFT JOIN sizes ps ON ps.up_id = t.up_id AND ps.month = t.month - INTERVAL 1 MONTH
LEFT JOIN themed pt ON pt.up_id = t.up_id AND pt.month = ps.month AND pt.theme = t.theme
