"""Structured Streaming jobs.

Each job reads Parquet files as they land in a folder, checkpoints to a ``progress`` folder, and can be
stopped and restarted at any time with exactly-once results. Late data is never dropped, so there are
no watermarks and state is stored on disk.
"""
