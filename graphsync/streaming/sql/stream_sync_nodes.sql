WITH winners AS (
    FROM (FROM stored UNION ALL BY NAME FROM valid) WHERE kind = 'node'
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC NULLS LAST, content_order DESC) = 1
)
SELECT label AS node_label, name AS node_name, content, ts, coalesce(node_id, new_id) AS node_id
FROM winners LEFT JOIN nodes USING (key) LEFT JOIN new_ids USING (key)
