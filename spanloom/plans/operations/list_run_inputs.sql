WITH raw_files AS (
    SELECT regexp_extract(file_path, '^s3://[^/]+/raw/run_date=[^/]+/run_id=[^/]+/') AS run_prefix,
           split_part(file_path, '/', 6)[8:] AS run_id, file_path
    FROM stored_files
    WHERE run_prefix <> ''
), inputs AS (
    SELECT run_prefix, file_path,
           (row_number() OVER (PARTITION BY run_prefix ORDER BY file_path) - 1)::INT AS shard
    FROM raw_files
    WHERE regexp_matches(lower(file_path), '\.(parquet|pq|csv)$')
)
SELECT *, count(file_path) OVER (PARTITION BY run_prefix) AS input_count
FROM (SELECT DISTINCT run_prefix, run_id FROM raw_files) LEFT JOIN inputs USING (run_prefix)
