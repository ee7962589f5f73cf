"""Table sinks that make replays safe.

Every sink writes whole partitions keyed by something the replay repeats
(a micro-batch id or a day), so writing the same input twice leaves the
same files.  Plain Parquet has no MERGE; merges are staged in a fresh
folder and then replace the touched partitions.  On a catalog with MERGE
support (a table format), the same functions map to ``MERGE INTO``.
"""
