"""Readers and writers: Parquet tables with declared schemas, CSV folders, fetched NAV payloads, report sinks."""
