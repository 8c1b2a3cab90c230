"""Batch jobs. Each takes a ``Warehouse``, updates its tables and returns a summary."""
