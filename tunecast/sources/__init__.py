"""Declared schemas, landed-table readers and file writers."""
