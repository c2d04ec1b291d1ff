SELECT theme_text,
       CASE top WHEN unsure THEN 'unsure' WHEN in_favour THEN 'yes' ELSE 'no' END AS recommend,
       1 / (exp(unsure - top) + exp(in_favour - top) + exp(against - top)) AS confidence
FROM (
    SELECT theme_text, coalesce(sum(category_weights[1]), 0) AS unsure,
           coalesce(sum(category_weights[2]), 0) AS in_favour,
           coalesce(sum(category_weights[3]), 0) AS against,
           greatest(unsure, in_favour, against) AS top
    FROM {{text_words($input)}}
    WHERE theme_text <> ''
    GROUP BY theme_text
)
