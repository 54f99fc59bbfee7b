"""Batch jobs. Each takes table names and paths, and is safe to rerun after a failure."""
