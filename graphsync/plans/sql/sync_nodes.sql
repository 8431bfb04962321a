SELECT label AS node_label, name AS node_name, action, properties, ts, record_id AS node_id
FROM graph_after WHERE mode = 'alone' AND kind = 'node'
