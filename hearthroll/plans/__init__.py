"""Batch jobs, grouped by subject.

A function decorated with ``@job`` takes ``(spark, data_dir)``, reads its tables and returns its result.
Jobs that write output also take ``output_dir``, which defaults to a new folder under the shared folder.
"""
