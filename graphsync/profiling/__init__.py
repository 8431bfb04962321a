"""Profiling reports on an export and the stored graph, for load planning and post-load validation."""
