"""End-to-end jobs and the named queries.

Each query is a function of ``(spark, data_dir)`` that reads the named
parquet tables of ``data_dir`` and returns a DataFrame; each job also writes
its declared outputs under the session's shared folder.
"""
