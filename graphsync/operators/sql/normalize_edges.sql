SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, properties, ts
FROM valid WHERE kind = 'edge'
