SELECT entry, count(DISTINCT comment_unique_key) FILTER (labelled) AS reviewed_comments,
       count(*) AS all_hits
FROM (
    SELECT comment_unique_key, {{lowered(theme_text)}} AS entry,
           comment_unique_key IN (SELECT comment_unique_key FROM labelled_spans) AS labelled,
           EXISTS (
               FROM labelled_spans l
               WHERE l.comment_unique_key = h.comment_unique_key AND l.theme IS NOT NULL
                 AND l.theme_start_char < l.theme_end_char
                 AND least(l.theme_end_char, h.theme_end_char)
                     > greatest(l.theme_start_char, h.theme_start_char)
           ) AS confirmed
    FROM {{filter_span_hits}} h
)
WHERE entry <> ''
GROUP BY entry
HAVING bool_or(labelled) AND NOT bool_or(confirmed)
