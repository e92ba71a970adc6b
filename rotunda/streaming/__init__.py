"""Structured Streaming jobs that update tables incrementally as files land.

Rows can arrive months late and must not be dropped, so there are no watermarks and state is
retained indefinitely. Run these jobs with the RocksDB state store, as ``rotunda.session`` does.
"""
