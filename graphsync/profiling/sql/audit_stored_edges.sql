WITH ends AS (
    SELECT edge_id, 'source' AS side, src_label AS node_label, src_name AS node_name, src_id AS held_id FROM stored_edges
    UNION ALL
    SELECT edge_id, 'target', dst_label, dst_name, dst_id FROM stored_edges
)
SELECT edge_id, side, node_label, node_name, if(node_id IS NULL, 'DANGLING', 'STALE_ID') AS finding, held_id,
       node_id AS expected_id
FROM ends LEFT JOIN stored_nodes USING (node_label, node_name) WHERE node_id IS DISTINCT FROM held_id
