WITH RECURSIVE links AS MATERIALIZED (SELECT src, dst, node_id FROM attached JOIN nodes ON nodes.key = dst),
routes(key, hops, next_id) USING KEY (key) AS (
    SELECT key, 0, NULL::VARCHAR FROM nodes WHERE node_label = 'market' AND node_name = 'mkt-central'
    UNION ALL
    SELECT src, min(hops) + 1, min(node_id) FROM routes JOIN links ON dst = key
    WHERE src NOT IN (SELECT key FROM recurring.routes) GROUP BY src
)
SELECT node_label, node_name, hops, next_id FROM nodes LEFT JOIN routes USING (key)
