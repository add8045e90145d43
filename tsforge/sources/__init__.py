"""Readers and writers for the feed, station, specification and model tables."""
