SELECT request_id,
       coalesce(
           nullif(run_id, ''),
           'request-' || request_id || '-' || left(md5(requested_at::VARCHAR), 8)
       ) AS run_id,
       coalesce(run_date, timezone('Europe/London', timezone('UTC', requested_at))::DATE)
           AS run_date,
       up_id,
       CASE WHEN up_id IS NULL OR up_id <= 0 THEN 'bad_up_id'
            WHEN r.run_id <> '' AND EXISTS (
                FROM run_requests e WHERE e.run_id = r.run_id AND e.request_id < r.request_id
            ) THEN 'run_id_taken'
            ELSE 'accepted' END AS verdict
FROM run_requests r
WHERE status = 'QUEUED'
