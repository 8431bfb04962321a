SELECT label AS node_label, name AS node_name, text AS properties, ts
FROM exported WHERE kind = 'node'
