"""Readers and writers at the edges of the jobs: topic, tables, CSV and archive files."""
