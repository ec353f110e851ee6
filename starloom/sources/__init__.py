"""Readers and writers for input tables, CSV files, the published warehouse and the Spark catalog."""
