SELECT DISTINCT d.label AS src_label, d.name AS src_name, d.dst_label, d.dst_name, d.edge_label,
       if(s.key IS NULL, 'NOT_FOUND', 'SUCCESS') AS status, s.record_id AS edge_id, s.src_id, s.dst_id, s.ts
FROM deletions d LEFT JOIN stored s USING (key) WHERE d.kind = 'edge'
