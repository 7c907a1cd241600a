"""Batch jobs that run operators against the warehouse. Each is safe to interrupt at any point and rerun."""
