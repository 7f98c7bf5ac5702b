"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a `Store`, and returns a writer that is ready to start.
The checkpoint is kept in the store, so restarting a job on the same store resumes it.
"""
