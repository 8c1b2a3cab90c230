"""Readers and writers for data outside the warehouse: CSV, workbooks, JDBC and snapshots."""
