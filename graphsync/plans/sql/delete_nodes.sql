WITH degrees AS (
    SELECT key, count(*) AS n FROM (SELECT unnest(list_distinct([src, dst])) AS key FROM stored WHERE kind = 'edge') GROUP BY key
)
SELECT DISTINCT d.label AS node_label, d.name AS node_name, if(s.key IS NULL, 'NOT_FOUND', 'SUCCESS') AS status,
       s.record_id AS node_id, s.ts, coalesce(n, 0) AS n_edges_removed
FROM deletions d LEFT JOIN stored s ON s.key = d.key LEFT JOIN degrees ON degrees.key = s.key
WHERE d.kind = 'node'
