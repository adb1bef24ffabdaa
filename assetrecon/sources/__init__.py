"""Readers and writers for the raw tables, the feed, the layer and run snapshots."""
