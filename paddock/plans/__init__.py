"""Batch jobs and reports.

Functions named ``run_*`` are jobs: they take input and output paths and publish tables. Functions that take
``(spark, data_dir)`` are queries over a directory of input tables. A query that needs a job's output runs the
job in a scratch directory and reads the result back. ``*_sql`` modules hold the equivalent DuckDB SQL queries.
"""
