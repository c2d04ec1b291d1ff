SELECT * FROM {{similar_pairs($input)}} WHERE 100 * dot * dot > 49 * norms
