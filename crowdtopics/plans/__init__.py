"""Named queries over a dataset directory.

A dataset directory holds one Parquet table per input, named as in ``sources.schemas.DATASET_SCHEMAS``. Every
public function here takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
write its output to scratch space and return that output, so the dataset is never modified.

Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding query module.
"""
