SELECT * EXCLUDE (shard) FROM raw_edges
WHERE nodelabelfrom IN (SELECT nodelabel FROM raw_nodes) AND nodelabelto IN (SELECT nodelabel FROM raw_nodes)
