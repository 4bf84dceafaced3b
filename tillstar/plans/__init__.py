"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by entry points of the form
``job(spark, data_dir, ...)`` that apply them to the input datasets in a directory.
"""
