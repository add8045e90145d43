"""Incremental processing of the incident feed: Structured Streaming jobs and
batch upserts that keep deduplicated rows and hourly tables current."""
