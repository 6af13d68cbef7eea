"""Batch jobs that publish tables. Each is safe to interrupt at any point and rerun."""
