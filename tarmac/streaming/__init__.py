"""Restart-safe Structured Streaming sinks that keep a result up to date."""
