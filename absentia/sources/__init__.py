"""Scans of stored tables and page captures, and the sinks that store results."""
