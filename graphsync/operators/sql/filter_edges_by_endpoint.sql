SELECT * EXCLUDE (shard) FROM raw_edges
WHERE EXISTS (FROM raw_nodes WHERE nodelabel = nodelabelfrom AND nodename = nodenamefrom)
  AND EXISTS (FROM raw_nodes WHERE nodelabel = nodelabelto AND nodename = nodenameto)
