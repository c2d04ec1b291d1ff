-- The 15 labelled points nearest to each distinct theme_text of the input, nearest first.
SELECT theme_text,
       min({distance: list_distance(v.embedding, n.embedding::DOUBLE[]), ref_id: ref_id,
            label: label}, 15) AS neighbours
FROM {{text_vectors($input)}} v, theme_neighbours n
GROUP BY theme_text
