"""Scratch folders for jobs that write files and read them back.

Jobs that must materialise data (round trips, table rewrites, checkpoints) write under the
folder that the cluster names in ``spark.checkpoint.dir``: it is shared by every executor and
survives the loss of any one of them.  A local session that names no such folder gets a private
temporary one, which is then registered as its checkpoint folder; on a cluster that is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering a local one when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.match(r"local(\[|\Z)", master):
        raise ValueError(
            f"This job writes files for later steps, but the session on {master} names no shared "
            "folder. Set spark.checkpoint.dir to one that all executors reach."
        )
    local = tempfile.mkdtemp(prefix="ordersmith-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/ordersmith/{label}-{uuid.uuid4().hex}"


def unique_name(label: str) -> str:
    """A catalog-safe name (table, view, database) unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared root and read back, for results that several steps use."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
