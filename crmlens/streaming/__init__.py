"""Structured Streaming versions of the incremental jobs.

Each job reads its growing tables with ``readStream``, keeps per-key state
(Spark's state store or fact tables written per micro-batch) and upserts its
result into a table.  Progress lives in a checkpoint folder, and every sink
is idempotent per micro-batch, so a restart after a stop neither loses nor
double-counts rows.
"""
