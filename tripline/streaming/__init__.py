"""Structured Streaming jobs.

Each ``start_*`` function starts a query on a ``StreamContext``. Its corresponding job function
takes ``(spark, data_dir)``, processes all recorded topic data in that folder and returns the
output. Rerunning a job with the same ``work_dir`` resumes from its checkpoint.
"""
