"""Batch jobs. Each reads input tables from a data directory, applies operators and returns its result.

Jobs that persist tables take an ``out`` directory, which defaults to a new scratch directory. Rerunning
such a job with the same directory resumes from the state it last published.
"""
