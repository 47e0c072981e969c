"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also accept ``output``, which defaults to a new directory under the cluster's shared
checkpoint directory. ``sql/`` contains equivalent plain SQL queries used by the tests.
"""
