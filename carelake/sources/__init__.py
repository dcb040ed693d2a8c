"""Readers and writers of the warehouse: raw extracts, CSV, JDBC, partitioned layout."""
