SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, action, properties, ts, stored_id AS edge_id
FROM changes WHERE kind = 'edge'
