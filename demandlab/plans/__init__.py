"""Batch jobs, organized by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist
state or quarantine rows also take ``output``, the directory of their store.
"""
