"""Structured Streaming jobs that update tables incrementally.

Each job has a ``start_`` function, which takes streams and a store and returns the running query,
and a ``stream_`` function, which backfills by replaying stored tables through that query and
returns the final result. Late data is always accepted, so there are no watermarks, and results do
not depend on micro-batch boundaries or arrival order.
"""
