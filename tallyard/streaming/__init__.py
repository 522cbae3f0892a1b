"""Structured Streaming jobs.

Each job takes streaming DataFrames (see :func:`tallyard.sources.files.read_stream`) and a folder
for its tables and checkpoint. Restarting with the same folder resumes without data loss or
duplicates. Rows arrive weeks out of order and none may be dropped, so no job sets a watermark.
"""
