"""SparkSession setup, configuration and size estimation helpers."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Quote text compresses about 10x, so even small files are expensive enough to parse to be worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Capturing the Python call site of every expression takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Preserve bucket pruning; otherwise a plain single-symbol read would scan every bucket.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Streams run the same plans in every micro-batch. These two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults. The master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("barflow")
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone without affecting the caller's other queries."""
    isolated_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def session_with_parallelism(spark: SparkSession, min_partitions: int) -> SparkSession:
    """Create an isolated session that uses at least ``min_partitions`` partitions for file scans and shuffles.

    Spark sizes partitions by compressed bytes, which leaves each task with millions of bars to group or sort.
    """
    scan_partitions = int(
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_counts = {
        "spark.sql.files.minPartitionNum": scan_partitions,
        "spark.sql.shuffle.partitions": shuffle_partitions,
    }
    return create_isolated_session(
        spark,
        {
            key: str(max(count, min_partitions))
            for key, count in partition_counts.items()
        },
    )


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to an isolated session with ``settings`` applied. See :func:`create_isolated_session`."""
    spark = df.sparkSession
    view_name = f"barflow_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return create_isolated_session(spark, settings).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a plain scan, this is the size on disk."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
