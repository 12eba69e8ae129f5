"""Structured Streaming jobs that incrementally update Parquet tables.

Data may arrive months late and duplicate readings must never be counted twice, so no job uses a
watermark. State that must be retained indefinitely is stored in tables, not in executor state.

Each job stores its checkpoint in its ``output_dir`` and resumes from there. Micro-batch writes are
idempotent, which gives exactly-once results.
"""
