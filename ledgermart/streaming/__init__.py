"""Incremental mart updates with Structured Streaming.

Each function takes streaming DataFrames and returns a ``DataStreamWriter``; the caller sets the trigger
and starts the query. Late data is always accepted, so there are no watermarks, and unbounded state is
stored in Parquet rather than executor memory. Restarting a stream never double-counts records.
"""
