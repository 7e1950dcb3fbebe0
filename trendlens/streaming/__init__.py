"""Structured Streaming jobs over arriving snapshot rows and delivered CSV files.

Every job reads a landing folder of Parquet files as a stream, keeps its
progress and state in a checkpoint folder, and can be stopped and restarted
without loss or repeats. Append-only results use Spark's file sink, which is
exactly-once with its checkpoint. Results that change as rows arrive are
kept by the built-in state store and written per micro-batch into a folder
named by the batch's epoch; rewriting an epoch after a failure replaces it,
so retries are idempotent, and the live table is the latest value per key.
"""
