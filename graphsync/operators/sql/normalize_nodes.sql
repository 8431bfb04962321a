SELECT label AS node_label, name AS node_name, properties, ts FROM valid WHERE kind = 'node'
