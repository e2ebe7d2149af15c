"""Streaming jobs that update tables incrementally. Each accepts streaming DataFrames from any source."""
