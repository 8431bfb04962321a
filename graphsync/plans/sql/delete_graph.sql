SELECT 'node' AS kind, count(*) AS n_before, 0::BIGINT AS n_after FROM stored_nodes
UNION ALL
SELECT 'edge', count(*), 0 FROM stored_edges
