"""Readers and writers: Parquet tables, delimited drops, manifests, sinks."""
