"""Structured Streaming jobs that incrementally update tables from logs.

Each job has its own directory. ``writers`` turns input streams into stream writers, which the
caller starts with a trigger of their choice, and ``table`` reads the current result.

Spark's state store holds running totals per key, such as a user-day, and each micro-batch applies
only the deltas for its own keys. Late data is never dropped, so there are no watermarks and the
state grows with the history; ``build_session`` therefore stores it off-heap in RocksDB.
The streaming report, which has the most keys, stores its state in a Parquet table instead.
Every write is keyed by batch ID, so replaying a batch after a failure is idempotent.
"""
