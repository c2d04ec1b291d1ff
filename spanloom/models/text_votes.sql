SELECT theme_text, voter.label, count(*)::INT AS votes,
       nearest.ref_id AS nearest_ref_id, nearest.distance AS nearest_distance
FROM (
    SELECT theme_text, neighbours[1] AS nearest, unnest(neighbours[1:5]) AS voter
    FROM {{text_neighbours($input)}}
)
GROUP BY theme_text, voter.label, nearest
QUALIFY row_number() OVER (PARTITION BY theme_text ORDER BY count(*) DESC, voter.label) = 1
