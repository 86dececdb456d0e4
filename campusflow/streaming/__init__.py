"""Incremental refresh: Structured Streaming jobs that keep report tables current as files land."""
