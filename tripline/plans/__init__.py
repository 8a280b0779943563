"""Batch jobs.

Each analysis is a function from DataFrames to a DataFrame. It is paired with a job function that
takes ``(spark, data_dir)`` and applies the analysis to the tables in that directory.
"""
