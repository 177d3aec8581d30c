"""Structured Streaming jobs: report ingest, de-duplication, episode sessions, feed landing."""
