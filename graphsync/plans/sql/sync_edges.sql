SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, action, properties, ts,
       coalesce(src_id, s.node_id) AS src_id, coalesce(dst_id, d.node_id) AS dst_id, record_id AS edge_id
FROM graph_after LEFT JOIN nodes s ON s.key = src LEFT JOIN nodes d ON d.key = dst
WHERE mode = 'alone' AND kind = 'edge'
