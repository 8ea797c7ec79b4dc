"""Structured Streaming ingest over load drops, restartable from checkpoints."""
