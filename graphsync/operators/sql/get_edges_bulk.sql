SELECT w.label AS src_label, w.name AS src_name, w.dst_label, w.dst_name, w.edge_label,
       if(s.key IS NULL, 'NOT_FOUND', 'SUCCESS') AS status, s.record_id AS edge_id, s.src_id, s.dst_id, s.properties, s.ts
FROM wanted w LEFT JOIN stored s USING (key) WHERE w.kind = 'edge'
