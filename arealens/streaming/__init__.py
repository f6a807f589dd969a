"""Structured Streaming jobs that keep the POI table, change counts, venues and profiles current."""
