WITH created AS (
    SELECT c.key, s.node_id AS src_id, d.node_id AS dst_id, properties, ts, new_id AS edge_id
    FROM changes c JOIN new_ids USING (key) JOIN nodes s ON s.key = src JOIN nodes d ON d.key = dst
    WHERE action = 'C'
)
SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label,
       CASE WHEN action != 'C' THEN 'ALREADY_EXISTS' WHEN attachable THEN 'SUCCESS' ELSE 'MISSING_ENDPOINT' END AS status,
       created.* EXCLUDE (key)
FROM changes LEFT JOIN created ON created.key = changes.key WHERE kind = 'edge'
