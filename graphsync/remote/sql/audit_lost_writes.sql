WITH last_writes AS (
    FROM sent WHERE task NOT LIKE 'Get%' AND acknowledged
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY sent_at DESC, request_id DESC, pos DESC) = 1
)
SELECT w.kind, w.label, w.name, w.dst_label, w.dst_name, w.edge_label,
       CASE WHEN task LIKE 'Delete%' THEN if(s.key IS NULL, NULL, 'STILL_STORED') WHEN s.key IS NULL THEN 'MISSING'
            WHEN s.content != coalesce(w.content, '[]') THEN 'CONTENT_DIFFERS' END AS finding,
       w.request_id, task, w.ts
FROM last_writes w LEFT JOIN stored s USING (key) WHERE finding IS NOT NULL
