"""Replay an archived table through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from barflow.session import with_session_settings
from barflow.sources.folders import (
    STAGING_WRITE_OPTIONS,
    UNSORTED_WRITE_SETTINGS,
    temporary_folder,
)


def assign_batches_by_arrival(df: DataFrame, num_batches: int) -> Column:
    """Return a batch id column for similarly sized batches in ``arrival_seq`` order.

    Triggers a Spark job to compute approximate percentiles of ``arrival_seq``.
    """
    percentiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    upper_bounds = (
        df.selectExpr(f"percentile_approx(arrival_seq, array({percentiles}))").first()[
            0
        ]
        or []
    )
    return expr(
        " + ".join(
            ["0", *(f"int(arrival_seq > {bound}L)" for bound in upper_bounds[:-1])]
        )
    )


def assign_batches_out_of_order(num_batches: int) -> Column:
    """Return a batch id column that hashes each delivery's entries across batches to simulate an unordered queue."""
    return expr(f"pmod(hash(arrival_seq, pos), {int(num_batches)})")


def replay(
    df: DataFrame, batch_id: Column, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Stream all rows of ``df``, unchanged, through ``job``, one batch at a time.

    Like a scheduled job, each run processes the available data and stops, and the next run resumes from the
    checkpoint. The job therefore never sees a partial batch, even where moving a folder is not atomic.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "replay") as folder:
        staging_folder = folder / "waiting"
        input_folder = (folder / "inbox").create()
        batched_df = with_session_settings(
            df.withColumn("batch", batch_id), UNSORTED_WRITE_SETTINGS
        )
        batched_df.write.options(**STAGING_WRITE_OPTIONS).partitionBy("batch").parquet(
            staging_folder.path
        )
        stream_df = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_folder.path)
        )
        writer = job(stream_df).trigger(availableNow=True)
        for batch_folder in sorted(
            staging_folder.matching("batch=*"),
            key=lambda f: int(f.name.partition("=")[2]),
        ):
            batch_folder.move_to(input_folder / batch_folder.name)
            writer.start().awaitTermination()
