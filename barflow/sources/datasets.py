"""Readers for a data directory's input tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas

DATASET_SCHEMAS = {
    "watchlist": schemas.WATCHLIST,
    "payloads": schemas.RESPONSES,
    "raw_bars": schemas.RAW_ENTRIES,
    schemas.PRICE_TABLE: schemas.NUMBERED_BARS,
    "selections": schemas.SELECTIONS,
    "symbol_colours": schemas.SYMBOL_COLOURS,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema to avoid reading Parquet footers during planning."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API responses pending ingestion."""
    return read_dataset(spark, data_dir, "payloads")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars from the price table."""
    return read_dataset(spark, data_dir, schemas.PRICE_TABLE)
