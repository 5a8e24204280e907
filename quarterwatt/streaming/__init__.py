"""Structured Streaming jobs that incrementally update stored tables.

Meter corrections arrive weeks late and trades can be replayed at any time, so no watermark could
bound these jobs' state without dropping data. Instead, the result table itself is the state,
partitioned by hour: a micro-batch reads and rewrites only the affected partitions, and executors
hold no state between batches. Every write is keyed by batch id, so a batch that Spark retries after
a failure is applied exactly once.
"""
