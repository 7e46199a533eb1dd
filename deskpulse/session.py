"""Session settings and shared storage locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession

# Settings the reports are designed for: adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions towards the advisory
# size and splits skewed ones; streaming state (seen survey and link ids,
# running counts) lives in RocksDB so it can outgrow the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "deskpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (and any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Streaming state, merge staging and lineage cuts live there, so they
    survive the loss of any executor.  Raises when the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for state")
    return root.rstrip("/")


def checked_checkpoint(df: DataFrame, *checks: Column) -> tuple[DataFrame, Row]:
    """Checkpoint `df` and evaluate aggregate `checks` over it in the same pass.

    The rows are cached, the checks run as one aggregate that fills the
    cache, and the checkpoint is written from the cache right after; the
    returned frame reads the checkpoint.  Without a checkpoint folder the
    frame stays lazy and only the checks run.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df, df.agg(*checks).first()
    cached = df.persist()
    written = cached.checkpoint(eager=False)
    stats = written.agg(*checks).first()
    cached.unpersist()
    return written, stats


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived relation to the shared checkpoint folder and read it from there.

    Later joins read the written rows instead of recomputing their lineage,
    and the copy survives the loss of an executor.  The rows are cached
    while the checkpoint is written, so they are computed once.  Without a
    checkpoint folder the relation stays lazy.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    cached = df.persist()
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written
