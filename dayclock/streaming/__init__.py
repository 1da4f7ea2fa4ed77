"""Structured Streaming jobs: ingest, continuous windows, feed readers, loaders."""
