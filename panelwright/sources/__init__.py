"""Readers and writers: declared table schemas, CSV files, the paged source."""
