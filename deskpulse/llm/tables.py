"""Reading corpus tables and keeping intermediate relations on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest relation, in rows, that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the cluster's shared folder and read it from there.

    The folder is the one `spark.checkpoint.dir` names, or the warehouse where
    that is unset; both are visible to every executor, so the rows survive the
    loss of any of them and later joins see the table's real size.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shipped_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored relation for broadcast when its counted rows stay under the bound."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
