"""Batch jobs that load, modify and export the stored graph. Each job writes its output tables and a report."""
