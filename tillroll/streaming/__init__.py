"""Incremental jobs over the line stream."""
