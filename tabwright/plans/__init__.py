"""Batch jobs. Each reads tables from a data directory, composes operators and returns its main result.

Jobs that write files accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
