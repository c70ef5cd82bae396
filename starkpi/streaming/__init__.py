"""Structured Streaming jobs that incrementally update stored tables.

None of them sets a watermark, so late-arriving sales are always counted on their event date and duplicates
are detected however late they arrive. Each job stores its checkpoint and output tables under one location,
and resumes from there without losing or duplicating rows.
"""
