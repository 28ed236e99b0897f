"""Structured Streaming jobs over incoming raw records and the update feed.

A job's final result is unaffected by arrival order, late data, batch boundaries, duplicates and restarts.
Watermarks would drop late rows, so they are not used and state is retained indefinitely, on disk in RocksDB.
"""
