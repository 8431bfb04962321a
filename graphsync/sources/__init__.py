"""Data sources and sinks: export shards, job output folders and the graph store."""
