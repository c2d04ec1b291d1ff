WITH raised AS (
    SELECT *, count(*) OVER (PARTITION BY theme) AS comments,
           count(DISTINCT comment_unique_key) OVER () AS n
    FROM {{comment_themes}}
)
SELECT a.theme AS theme_a, b.theme AS theme_b, count(*) AS comments_both, a.comments AS comments_a,
       b.comments AS comments_b, count(*) * a.n / (a.comments * b.comments) AS lift
FROM raised a JOIN raised b ON a.comment_unique_key = b.comment_unique_key AND a.theme < b.theme
GROUP BY a.theme, b.theme, a.comments, b.comments, a.n
