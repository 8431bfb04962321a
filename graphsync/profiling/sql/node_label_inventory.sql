SELECT node_label, count(*) FILTER (NOT is_stored) AS n_rows, count(DISTINCT nodename) AS n_names,
       count(*) FILTER (is_stored) AS n_stored
FROM (SELECT nodelabel AS node_label, nodename, false AS is_stored FROM raw_nodes
      UNION ALL SELECT node_label, NULL, true FROM stored_nodes)
WHERE node_label IS NOT NULL GROUP BY node_label
