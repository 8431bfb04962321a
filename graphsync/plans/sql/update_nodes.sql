SELECT label AS node_label, name AS node_name, if(action = 'C', 'NOT_FOUND', 'SUCCESS') AS status, stored_id AS node_id,
       if(action = 'C', NULL, updated_properties) AS properties, if(action = 'C', NULL, ts) AS ts
FROM changes WHERE kind = 'node'
