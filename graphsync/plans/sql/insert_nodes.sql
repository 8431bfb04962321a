SELECT label AS node_label, name AS node_name, if(action = 'C', 'SUCCESS', 'ALREADY_EXISTS') AS status,
       if(action = 'C', properties, stored_properties) AS properties, if(action = 'C', ts, stored_ts) AS ts,
       coalesce(stored_id, new_id) AS node_id
FROM changes JOIN new_ids USING (key) WHERE kind = 'node'
