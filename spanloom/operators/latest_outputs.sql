SELECT * FROM retrained_outputs
WHERE spans IS NOT NULL AND scores IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY comment_unique_key, theme ORDER BY scored_at DESC, output_id DESC
) = 1
