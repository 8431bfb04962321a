SELECT DISTINCT nodelabel AS node_label FROM raw_nodes WHERE nodelabel IS NOT NULL
