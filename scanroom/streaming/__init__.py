"""Incremental versions of the jobs, built on Structured Streaming.

Each function takes a `Run`, for its static tables, output path and as-of time, and `streams`, the
same tables as streaming DataFrames. It processes all data that has arrived since its last call and
returns the table it maintains. Events can arrive days late and must still be counted, so no stream
uses a watermark, and results never depend on micro-batch boundaries.
"""
