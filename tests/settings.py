"""Helpers for temporarily overriding Spark configuration and listing the shared checkpoint directory."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting within a ``with`` block. The override affects every query in the session."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def list_scratch_folders(spark: SparkSession) -> set[str]:
    return set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
