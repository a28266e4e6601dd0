"""Structured Streaming jobs.

Each call processes all available data and then returns. Calling a job again with the same ``output_dir``
resumes from its checkpoint, so a scheduler can run it at any interval.
"""
