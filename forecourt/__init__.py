"""Forecourt unifies vehicle dealer data feeds on Spark.

Jobs are listed in :mod:`forecourt.jobs` and can be run with ``python -m forecourt``.
"""
