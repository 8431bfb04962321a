WITH asked AS (
    SELECT key, first(request_id ORDER BY sent_at DESC, request_id DESC) FILTER (usable) AS request_id
    FROM sent WHERE task LIKE 'Get%' GROUP BY key
),
found AS (FROM listed QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY pos) = 1)
SELECT l.kind, l.label, l.name, l.dst_label, l.dst_name, l.edge_label,
       CASE WHEN a.request_id IS NULL THEN 'F' WHEN f.key IS NULL THEN 'C'
            WHEN coalesce(f.content, '[]') = l.content THEN 'S' ELSE 'U' END AS action,
       a.request_id, f.record_id
FROM latest l JOIN asked a ON a.key = l.key LEFT JOIN found f ON f.key = l.key AND f.request_id = a.request_id
