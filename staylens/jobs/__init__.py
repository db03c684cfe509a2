"""Batch jobs that publish results or update stored tables. All are safe to rerun."""
