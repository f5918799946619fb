"""Structured Streaming versions of the copy and change-feed jobs."""
