"""End-to-end batch jobs, with one module per subject area.

Functions that take ``(spark, data_dir)`` read their tables from that directory and return one DataFrame.
Functions ending in ``_job`` take input DataFrames and return a ``JobResult``, which also
contains the job's reports and fitted models. The ``*_sql`` modules provide DuckDB reference
queries for results with an exact definition, and the tests compare the two implementations.
"""
