"""Bulk API client for a remote graph store, and utilities for reading its call log."""
