"""Readers and writers: resource tables, file logs, CSV, named files, versioned tables and the catalog."""
