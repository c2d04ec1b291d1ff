SELECT file_path,
       if(starts_with(file_path, 's3://'), split_part(file_path, '/', 3), NULL) AS bucket,
       coalesce(file_path[length(bucket) + 7:], file_path) AS object_key,
       left(file_path, length(file_path) - length(file_name)) AS parent_prefix,
       if(contains(ltrim(file_name, '.'), '.'), '.' || lower(split_part(file_name, '.', -1)), '')
           AS extension,
       CASE WHEN extension = '' THEN 'prefix'
            WHEN extension IN ('.parquet', '.pq') THEN 'parquet'
            WHEN extension = '.csv' THEN 'csv'
            WHEN extension = '.txt' THEN 'csv_if_named'
            ELSE 'unsupported' END AS kind
FROM (SELECT file_path, split_part(file_path, '/', -1) AS file_name FROM stored_files)
