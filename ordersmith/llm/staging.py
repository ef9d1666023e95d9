"""Intermediate tables kept as files, so that a lost executor never costs earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordersmith import workspace


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and return the table read back.

    The result no longer depends on how ``df`` was made: values that a plan may only compute
    once (row numbers, partition numbers) stay fixed, and later jobs start from the files.
    """
    path = workspace.new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
