WITH latest AS {{latest_outputs}}
SELECT 'original' AS origin, span_id AS source_id, 0 AS position,
       * EXCLUDE (span_id, up_id, scored_at)
FROM {{passing_candidates}} ANTI JOIN latest USING (comment_unique_key, theme)
UNION ALL
SELECT 'retrained', * EXCLUDE (passes)
FROM {{flatten_model_outputs}} SEMI JOIN latest USING (output_id)
WHERE passes
