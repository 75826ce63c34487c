"""Structured Streaming jobs.

Each job has two entry points. One takes any streaming DataFrame and returns a writer that is ready to
start. The other, named ``stream_...``, incrementally processes a stored table's new files with that writer and
returns the cumulative result.

Monthly sales and the request deduplication blocks are kept in Spark's state store. Stock, locks, reset tokens, receipts
and view counters are kept in published tables bucketed by key, because the state store assigns each key to a single
task, whereas the batch operators can split a hot key across tasks. State never expires.
"""
