SELECT label AS node_label, name AS node_name, action, properties, ts, stored_id AS node_id
FROM changes WHERE kind = 'node'
