SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, text AS properties, ts
FROM exported WHERE kind = 'edge'
