"""Structured Streaming jobs that incrementally update stored tables.

Each `start_*` function returns the running query. Without an `interval`, it processes the available data and
stops; with one, such as "5 minutes", it keeps running. Restarting with the same checkpoint resumes where it
left off. Rows can arrive months late and must still be processed, so no job sets a watermark.
"""
