WITH training AS (SELECT * FROM labelled_spans WHERE fold = 'train'),
marked AS (
    SELECT DISTINCT comment_unique_key, theme, theme_start_char, theme_end_char
    FROM training
    WHERE theme IS NOT NULL AND theme_start_char IS NOT NULL AND theme_end_char IS NOT NULL
), tried AS (
    SELECT m.theme, pct, count(DISTINCT span_id) AS kept,
           count(DISTINCT span_id) FILTER (l.theme IS NOT NULL) AS confirmed,
           count(DISTINCT l) FILTER (l.theme IS NOT NULL) AS found,
           (SELECT count(*) FROM marked WHERE marked.theme = m.theme) AS all_labels
    FROM theme_models m
    JOIN range(5, 100, 5) thresholds(pct) ON true
    LEFT JOIN (FROM span_candidates SEMI JOIN training USING (comment_unique_key)) c
      ON c.theme = m.theme AND score::DOUBLE >= pct / 100
    LEFT JOIN marked l ON l.comment_unique_key = c.comment_unique_key AND l.theme = c.theme
     AND least(l.theme_end_char, c.theme_end_char)
         > greatest(l.theme_start_char, c.theme_start_char)
    GROUP BY m.theme, pct
)
SELECT theme, pct::INT AS threshold_pct, kept AS kept_spans,
       if(found = 0, 0, 2 * confirmed * found / (confirmed * all_labels + found * kept)) AS f1
FROM tried
QUALIFY row_number() OVER (PARTITION BY theme ORDER BY f1 DESC, pct DESC) = 1
