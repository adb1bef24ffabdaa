"""Structured Streaming jobs for arriving device records and meter events."""
