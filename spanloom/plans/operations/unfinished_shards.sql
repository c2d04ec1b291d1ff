SELECT i.file_path, run_id, shard, if(count(o.file_path) = 0, 'missing', 'empty') AS problem,
       own.size_bytes AS input_bytes
FROM {{list_run_inputs}} i
JOIN stored_files own USING (file_path)
LEFT JOIN (FROM stored_files WHERE ends_with(lower(file_path), '.parquet')) o
  ON regexp_extract(o.file_path, '^([^/]*/){6}') = format(
         's3://{}/scored/run_id={}/shard={}/', split_part(run_prefix, '/', 3), run_id, shard
     )
GROUP BY i.file_path, run_id, shard, own.size_bytes
HAVING coalesce(max(o.size_bytes), 0) <= 0
