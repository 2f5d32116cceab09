"""Structured Streaming jobs.

Functions named ``run_*`` are job entry points: they take input, output and state locations and resume from
the previous run. They return after processing all available data, unless ``every`` sets a trigger interval
(such as ``"30 seconds"``). Functions that take ``(spark, data_dir)`` replay stored tables through a job in a
scratch directory and return the result. ``*_sql`` modules define the equivalent queries in DuckDB SQL.
"""
