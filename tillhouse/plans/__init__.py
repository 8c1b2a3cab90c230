"""Warehouse business logic as DataFrame transformations. Nothing here modifies a table."""
