SELECT label AS node_label, name AS node_name, if(action = 'C', 'DELETE', 'RESTORE') AS undo,
       stored_id AS node_id, stored_properties AS properties, stored_ts AS ts
FROM changes WHERE kind = 'node' AND action != 'S'
