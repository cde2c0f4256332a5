"""Structured Streaming jobs that incrementally update stored tables.

None of them uses a watermark, so late-arriving reports are never dropped.
"""
