WITH writes AS (
    SELECT *, row_number() OVER (ORDER BY sent_at, request_id, pos) AS turn FROM sent WHERE task NOT LIKE 'Get%' AND acknowledged
),
first_listings AS (FROM listed QUALIFY row_number() OVER (PARTITION BY request_id, key, ts ORDER BY pos) = 1),
states AS (
    SELECT key, src, dst, kind, label, name, dst_label, dst_name, edge_label, record_id, src_id, dst_id, content, ts,
           NULL::BIGINT AS request_id, 0 AS turn, true AS alive
    FROM stored
    UNION ALL
    SELECT key, w.src, w.dst, w.kind, w.label, w.name, w.dst_label, w.dst_name, w.edge_label, l.record_id, l.src_id,
           l.dst_id, coalesce(w.content, '[]'), ts, request_id, turn, w.task NOT LIKE 'Delete%'
    FROM writes w JOIN first_listings l USING (request_id, key, ts)
),
node_deletions AS (SELECT key, max(turn) AS turn FROM writes WHERE task = 'DeleteNodes' GROUP BY key)
SELECT kind, label, name, dst_label, dst_name, edge_label, record_id, src_id, dst_id, content, ts, request_id
FROM (FROM states QUALIFY row_number() OVER (PARTITION BY key ORDER BY turn DESC) = 1) s
LEFT JOIN node_deletions a ON a.key = s.src LEFT JOIN node_deletions b ON b.key = s.dst
WHERE alive AND s.turn >= greatest(a.turn, b.turn, 0)
