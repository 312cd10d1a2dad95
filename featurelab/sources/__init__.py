"""Readers and writers: files, catalog tables, JDBC and the raw feeds of the ratings service."""
