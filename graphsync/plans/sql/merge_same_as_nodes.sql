WITH RECURSIVE same AS MATERIALIZED (
    SELECT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM attached WHERE edge_label = 'SAME_AS'
),
reach(key, other) AS (SELECT key, key FROM nodes UNION SELECT key, b FROM reach JOIN same ON a = other),
homes AS (
    SELECT reach.key, node_label, node_name, node_id FROM reach JOIN nodes ON nodes.key = other
    QUALIFY row_number() OVER (PARTITION BY reach.key ORDER BY node_label, node_name) = 1
)
SELECT s.node_label AS src_label, s.node_name AS src_name, d.node_label AS dst_label, d.node_name AS dst_name, edge_label,
       s.node_id AS src_id, d.node_id AS dst_id, record_id AS edge_id, properties, ts,
       count(*) OVER (PARTITION BY s.node_id, d.node_id, edge_label) AS n_merged
FROM attached JOIN homes s ON s.key = src JOIN homes d ON d.key = dst
WHERE edge_label != 'SAME_AS'
QUALIFY row_number() OVER (PARTITION BY s.node_id, d.node_id, edge_label ORDER BY ts DESC NULLS LAST, record_id) = 1
