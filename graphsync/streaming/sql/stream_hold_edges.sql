WITH known AS (SELECT key FROM nodes UNION SELECT key FROM valid WHERE kind = 'node'),
edges AS (SELECT *, src IN (FROM known) AS has_source, dst IN (FROM known) AS has_target FROM valid WHERE kind = 'edge')
SELECT DISTINCT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, ts,
       if(has_source AND has_target, 'RELEASED', 'WAITING') AS status,
       CASE WHEN has_source AND has_target THEN NULL WHEN has_source THEN 'target' WHEN has_target THEN 'source'
            ELSE 'both' END AS waiting_for
FROM edges
