"""Readers and writers: declared-schema scans, CSV/JSON/text/Parquet/JDBC sinks and the shared work folder."""
