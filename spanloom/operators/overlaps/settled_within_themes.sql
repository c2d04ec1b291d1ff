WITH losers AS (SELECT loser FROM {{overlapping_pairs($input)}} WHERE same_theme)
SELECT * REPLACE (if(place IN (FROM losers), 0, relevant) AS relevant) FROM $input
