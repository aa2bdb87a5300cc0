"""Batch jobs.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write output also take
``work_dir``; rerunning one with the same directory resumes or overwrites its previous output.
A job module's ``*_sql`` counterpart defines the equivalent DuckDB reference queries used by the tests.
"""
