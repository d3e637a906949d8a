"""JDBC tables of bars in a relational database such as PostgreSQL."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from barflow.schemas import BAR_COLUMNS, BAR_KEY, MAX_SYMBOL_LENGTH
from barflow.sources.folders import (
    materialise,
    materialise_to_scratch,
    temporary_folder,
)

# By default, Spark maps strings to large object types, which some databases can neither index nor compare.
_VARCHAR_LENGTHS = {"id": 32, "symbol": MAX_SYMBOL_LENGTH, "signal": 4}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` accepts ``user``, ``password`` and any other JDBC option."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @property
    def spark_options(self) -> dict[str, object]:
        batch_options = {"fetchsize": self.batch_rows, "batchsize": self.batch_rows}
        return {
            "url": self.url,
            "numPartitions": self.connections,
            **batch_options,
            **self.options,
        }


def read_table(
    spark: SparkSession, database: Database, name: str, split_by: str | None = None
) -> DataFrame:
    """Read a table using the database's schema, with predicate pushdown and column pruning.

    If ``split_by`` names a numeric, date or timestamp column, the read is range-partitioned on it and uses
    parallel connections.
    """
    _validate_table_name(name)
    partition_options = {}
    if split_by is not None:
        quoted_column = '"' + split_by.replace('"', '""') + '"'
        bounds_query = f"SELECT min({quoted_column}) AS lowest, max({quoted_column}) AS highest FROM {name}"
        lower_bound, upper_bound = _read_jdbc(
            spark, database, query=bounds_query
        ).first()
        if lower_bound is not None:
            partition_options = {
                "partitionColumn": split_by,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
    return _read_jdbc(spark, database, dbtable=name, **partition_options)


def _validate_table_name(name: str) -> None:
    if not re.fullmatch(r"\w+(\.\w+)?", name):
        raise ValueError(f"not a plain table name: {name!r}")


def _read_jdbc(spark: SparkSession, database: Database, **options: object) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .options(**{**database.spark_options, **options})
        .load()
    )


class JdbcTable:
    """A table of bars, read and written over parallel JDBC connections.

    Each connection commits independently. If a task is retried after committing, the table's unique key fails
    the job rather than allowing duplicate rows, and the job can be rerun.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: StructType
    ):
        _validate_table_name(name)
        self.schema = schema
        self._spark = spark
        self._database = database
        self._name = name

    def read(self) -> DataFrame:
        """Read the table, partitioned by date range."""
        return read_table(
            self._spark, self._database, self._name, split_by="date"
        ).selectExpr(*self.schema.names)

    def append(self, df: DataFrame) -> DataFrame:
        """Insert ``df``. Any additional table columns, such as a serial id, get their defaults.

        The rows are staged first because they usually depend on this table and would change during the insert.
        """
        staged_df = materialise_to_scratch(df.selectExpr(*self.schema.names), "insert")
        self._save(staged_df, "append")
        return staged_df

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by symbol and date, and return the upserted rows.

        Spark's JDBC writer only supports inserts, so the table is rewritten unless all keys are new.
        """
        staged_df = materialise_to_scratch(df.selectExpr(*self.schema.names), "upsert")
        existing_df = self.read()
        if staged_df.join(existing_df, list(BAR_KEY), "left_semi").isEmpty():
            self._save(staged_df, "append")
        else:
            self.replace(
                existing_df.join(staged_df, list(BAR_KEY), "left_anti").unionByName(
                    staged_df
                )
            )
        return staged_df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which is fully materialised before the table is modified."""
        with temporary_folder(self._spark, "replace") as staging_folder:
            staged_df = materialise(df.selectExpr(*self.schema.names), staging_folder)
            self.reset()
            self._save(staged_df, "append")

    def reset(self) -> None:
        """Drop the table if it exists, and create it empty with its unique key and an index on the date."""
        table_schema = StructType(
            [
                StructField(f.name, f.dataType, f.name not in BAR_COLUMNS)
                for f in self.schema
            ]
        )
        varchar_ddl = (
            f"{name} VARCHAR({length})"
            for name, length in _VARCHAR_LENGTHS.items()
            if name in table_schema.names
        )
        empty_df = self._spark.createDataFrame([], table_schema).limit(0)
        self._save(empty_df, "overwrite", createTableColumnTypes=", ".join(varchar_ddl))
        index_prefix = self._name.rpartition(".")[2]
        self._execute(
            f'CREATE UNIQUE INDEX {index_prefix}_key ON {self._name} ("symbol", "date")'
        )
        self._execute(f'CREATE INDEX {index_prefix}_date ON {self._name} ("date")')

    def _execute(self, statement: str) -> None:
        """Execute SQL as a read's ``sessionInitStatement``, Spark's only way to run an arbitrary statement."""
        count_query = f"SELECT count(*) AS n FROM {self._name}"
        _read_jdbc(
            self._spark,
            self._database,
            query=count_query,
            sessionInitStatement=statement,
        ).first()

    def _save(self, df: DataFrame, mode: str, **options: object) -> None:
        options = {**self._database.spark_options, "dbtable": self._name, **options}
        df.write.format("jdbc").mode(mode).options(**options).save()
