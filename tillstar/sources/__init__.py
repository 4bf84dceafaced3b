"""Readers and writers: input datasets, CSV files, the raw zone, stored tables and JDBC."""
