"""Batch jobs that update stored tables incrementally."""
