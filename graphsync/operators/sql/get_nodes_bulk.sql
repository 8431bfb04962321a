SELECT w.label AS node_label, w.name AS node_name, if(s.key IS NULL, 'NOT_FOUND', 'SUCCESS') AS status,
       s.record_id AS node_id, s.properties, s.ts
FROM wanted w LEFT JOIN stored s USING (key) WHERE w.kind = 'node'
