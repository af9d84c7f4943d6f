"""Readers and writers: typed table scans, command-log ingestion, JDBC and schema upgrades."""
