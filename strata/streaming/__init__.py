"""Structured Streaming jobs over arriving export files.

``sources`` reads export files as they land and keeps first-arrival state
in Spark's state store; ``tables`` holds per-batch output folders that make
a replayed batch harmless. ``orders``, ``customers`` and ``access`` are the
jobs: Bronze ingest, Gold monthly revenue, daily arrival counts, the
customer upsert and hourly PII-read counts.
"""
