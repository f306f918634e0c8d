"""Structured Streaming jobs that incrementally update tables from files, orders and stock counts.

Late rows are never dropped, so the jobs cannot use watermarks to evict state. Unbounded state is
stored in Parquet tables partitioned by key range. Each micro-batch reads and rewrites only the
ranges that its rows fall in, so its cost does not grow with the history.

Each job takes streaming DataFrames from any source and returns the started query. By default it
processes all available data and stops; pass a `trigger` to keep it running. On restart, it resumes
from its checkpoint in the lake.
"""
