"""Batch jobs and reports.

Functions taking ``(spark, data_dir)`` read the fleet's Parquet tables
(:mod:`tinetrack.sources.tables`) and return a DataFrame. Those that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding module, written
for clarity rather than scale. The tests check that both produce the same results.
"""
