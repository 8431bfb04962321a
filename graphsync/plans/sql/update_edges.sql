SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, if(action = 'C', 'NOT_FOUND', 'SUCCESS') AS status,
       stored_id AS edge_id, stored_src_id AS src_id, stored_dst_id AS dst_id,
       if(action = 'C', NULL, updated_properties) AS properties, if(action = 'C', NULL, ts) AS ts
FROM changes WHERE kind = 'edge'
