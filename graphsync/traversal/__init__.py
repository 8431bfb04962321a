"""Iterative graph algorithms: connected components, hierarchies, paths and centrality.

Each iteration is checkpointed to the shared scratch folder, which keeps query plans short and limits
recomputation after an executor failure to the current iteration.
"""
