-- What calibration is fitted to: the training comments' candidates, and how many a label confirms.
WITH training AS (SELECT * FROM labelled_spans WHERE fold = 'train')
SELECT theme, score::DOUBLE AS score, count(*) AS spans,
       count(*) FILTER (EXISTS (
           FROM training l
           WHERE l.comment_unique_key = c.comment_unique_key AND l.theme = c.theme
             AND l.theme_start_char < l.theme_end_char
             AND least(l.theme_end_char, c.theme_end_char)
                 > greatest(l.theme_start_char, c.theme_start_char)
       )) AS confirmed
FROM span_candidates c SEMI JOIN training USING (comment_unique_key)
GROUP BY theme, score
