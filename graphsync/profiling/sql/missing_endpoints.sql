WITH ends AS (
    SELECT unnest([label, dst_label]) AS node_label, unnest([name, dst_name]) AS node_name,
           unnest([src, dst]) AS key, unnest([true, false]) AS is_source
    FROM exported WHERE kind = 'edge'
)
SELECT node_label, node_name,
       CASE WHEN key IS NULL THEN 'NULL_KEY'
            WHEN NOT EXISTS (FROM raw_nodes WHERE nodelabel = node_label) THEN 'UNKNOWN_LABEL'
            WHEN EXISTS (FROM raw_nodes WHERE nodename = node_name AND nodelabel IS NOT NULL) THEN 'OTHER_LABEL'
            ELSE 'UNKNOWN_NAME' END AS reason,
       count(*) FILTER (is_source) AS n_as_source, count(*) FILTER (NOT is_source) AS n_as_target,
       (key IN (SELECT key FROM nodes)) IS TRUE AS is_stored
FROM ends ANTI JOIN exported_keys USING (key) GROUP BY node_label, node_name, key
