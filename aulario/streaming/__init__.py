"""Structured Streaming jobs that continuously ingest files and submissions."""
