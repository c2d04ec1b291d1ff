WITH scores AS (
    SELECT theme, date_trunc('month', scored_at)::DATE AS month, score::DOUBLE AS score
    FROM span_candidates
), both_months AS (
    SELECT *, true AS is_now FROM scores
    UNION ALL
    SELECT theme, (month + INTERVAL 1 MONTH)::DATE, score, false FROM scores
), compared AS (
    SELECT *, count(*) FILTER (is_now) OVER up_to / nullif(count(*) FILTER (is_now) OVER whole, 0)
            - count(*) FILTER (NOT is_now) OVER up_to
              / nullif(count(*) FILTER (NOT is_now) OVER whole, 0) AS difference
    FROM both_months
    WINDOW whole AS (PARTITION BY theme, month), up_to AS (PARTITION BY theme, month ORDER BY score)
)
SELECT theme, month, count(*) FILTER (is_now) AS spans, avg(score) FILTER (is_now) AS mean_score,
       max(abs(difference)) AS drift
FROM compared
GROUP BY theme, month
HAVING spans > 0
