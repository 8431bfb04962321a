SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, ts, s.node_id AS src_id, d.node_id AS dst_id,
       if(s.key IS NULL OR d.key IS NULL, 'MISSING_ENDPOINT', 'SUCCESS') AS status
FROM exported LEFT JOIN nodes s ON s.key = src LEFT JOIN nodes d ON d.key = dst
WHERE kind = 'edge'
