"""Readers and writers: CSV exports, topics and their messages, the Parquet history, results and the catalog."""
