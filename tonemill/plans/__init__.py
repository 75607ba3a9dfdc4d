"""Batch jobs.

A job is a function that takes a Spark session and an input (a directory or ``tonemill.Locations``) and
returns a DataFrame. Jobs that write files also take an ``output`` directory, where a rerun overwrites
only that job's previous output. If ``output`` is omitted, they write under ``spark.checkpoint.dir``.
"""
