"""Versioned Parquet tables with atomic overwrites.

Overwriting in place deletes a table before its new contents exist. Instead, each overwrite goes to a new version
folder that readers use only once it is marked complete, so a lost executor or a failed job leaves the table
unchanged. A table instance only deletes superseded versions that it wrote itself.

Concurrent writers are not supported.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from barflow.session import estimate_size_bytes, with_session_settings
from barflow.sources.folders import Folder, read_parquet

# One task sorts a whole bucket. An analysed bar takes about 400 bytes in memory, regardless of on-disk compression.
ROWS_PER_BUCKET = 500_000
BYTES_PER_BUCKET = 256 * 2**20
_MAX_BUCKETS = 100_000
_COMPLETE_MARKER = "_COMPLETE"
_SEEN_MARKER_PREFIX = "_SEEN-"
# Allows a table bucketed by symbol to be joined on symbol and date without shuffling it.
_BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class Table(Protocol):
    """The table storage interface used by jobs."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows, materialised to avoid recomputation."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def reset(self) -> None:
        """Truncate the table."""


def insert_if_absent(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    key_filter: Column | None = None,
) -> DataFrame:
    """Append and return the rows whose key is not yet in the table. ``df`` must be unique on ``key_columns``.

    ``key_filter`` is a predicate on the key that every row of ``df`` must satisfy. It prunes the table scan.
    """
    existing_df = (
        table.read() if key_filter is None else table.read().filter(key_filter)
    )
    return table.append(df.join(existing_df, list(key_columns), "left_anti"))


def estimate_bucket_count(spark: SparkSession, bars: int) -> int:
    """Return a bucket count for ``bars`` rows that uses all cores and limits each task to a few hundred megabytes."""
    target_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(bars / ROWS_PER_BUCKET)
    )
    return min(target_buckets, _MAX_BUCKETS)


class _TableVersions:
    """Manages the numbered version folders of a table."""

    def __init__(self, root: Folder):
        self._root = root
        self._written: list[Folder] = []

    def complete(self) -> list[Folder]:
        """Return the versions marked complete, oldest first."""
        return [
            marker.parent
            for marker in self._root.matching(f"v[0-9]*/{_COMPLETE_MARKER}")
        ]

    @contextmanager
    def new(self, suffix: str = "") -> Iterator[Folder]:
        version_numbers = (
            int(re.match(r"v(\d+)", folder.name)[1])
            for folder in self._root.matching("v[0-9]*")
        )
        version = (
            self._root / f"v{max(version_numbers, default=0) + 1:08d}{suffix}"
        ).create()
        try:
            yield version
        except BaseException:
            version.remove()
            raise
        (version / _COMPLETE_MARKER).touch()
        self._written.append(version)

    def prune(self, keep: Iterable[Folder]) -> None:
        retained_names = {version.name for version in keep}
        for version in [
            version for version in self._written if version.name not in retained_names
        ]:
            version.remove()
            self._written.remove(version)


class ParquetTable:
    """A Parquet table that reads from its latest complete version, or is empty if there is none."""

    def __init__(self, folder: Folder, schema: StructType):
        self.schema = self._file_schema = schema
        self._spark = folder.spark
        self._versions = _TableVersions(folder)

    def read(self) -> DataFrame:
        versions = self._versions.complete()
        return self._read(versions[-1]) if versions else self._read_files()

    def append(self, df: DataFrame) -> DataFrame:
        if not self._versions.complete():
            self.reset()
        return self._read_files(self._add_part(df, self._versions.complete()[-1]).path)

    def replace(self, df: DataFrame) -> None:
        with self._versions.new(self._suffix()) as version:
            self._add_part(df, version)
        # Retain the previous version for readers that are still using it.
        self._versions.prune(keep=self._versions.complete()[-2:])

    def reset(self) -> None:
        with self._versions.new(self._suffix()):
            pass

    def compact(self) -> None:
        """Compact the small files created by appends into fewer, larger files."""
        self.replace(self.read())

    def parts(self) -> set[str]:
        """Return the part names in the current version. Each write creates one uniquely named part."""
        return {part.name for part in self._in_current_version("part-*")}

    def read_parts(self, names: set[str]) -> DataFrame:
        """Read the rows of the named parts."""
        return self._read_files(
            *(
                part.path
                for part in self._in_current_version("part-*")
                if part.name in names
            )
        )

    def mark(self, names: set[str]) -> None:
        """Mark the named inputs as processed. Replacing or resetting the table clears the markers."""
        version = self._versions.complete()[-1]
        for name in names - self.marks():
            (version / f"{_SEEN_MARKER_PREFIX}{name}").touch()

    def marks(self) -> set[str]:
        return {
            marker.name.removeprefix(_SEEN_MARKER_PREFIX)
            for marker in self._in_current_version(f"{_SEEN_MARKER_PREFIX}*")
        }

    def superseded(self) -> list[str]:
        """Return the paths of earlier versions, which a retention policy may delete."""
        return [version.path for version in self._versions.complete()[:-1]]

    def _suffix(self) -> str:
        return ""

    def _in_current_version(self, pattern: str) -> list[Folder]:
        return [
            match
            for version in self._versions.complete()[-1:]
            for match in version.matching(pattern)
        ]

    def _add_part(self, df: DataFrame, version: Folder) -> Folder:
        """Write ``df`` to its own part folder, so that exactly these rows can be read back."""
        part = version / f"part-{uuid.uuid4().hex}"
        self._write(df.selectExpr(*self._file_schema.names), part)
        return part

    def _read_files(self, *paths: str) -> DataFrame:
        return read_parquet(self._spark, self.schema, paths)

    def _read(self, version: Folder) -> DataFrame:
        return self._read_files(version.path)

    def _write(self, df: DataFrame, part: Folder) -> None:
        df.write.parquet(part.path)


class BucketedTable(ParquetTable):
    """A table of bars, bucketed by symbol and sorted by symbol and date in place of indexes.

    Reading one symbol scans one bucket, and windows and joins by symbol do not shuffle the table. ``buckets``
    takes effect on the next overwrite, since each version stores its bucket count in its name. It defaults to
    the current count, or to one per core for a new table.
    """

    def __init__(self, folder: Folder, schema: StructType, buckets: int | None = None):
        super().__init__(folder, schema)
        if buckets is None:
            versions = self._versions.complete()
            buckets = (
                self._buckets(versions[-1])
                if versions
                else estimate_bucket_count(folder.spark, bars=0)
            )
        self.buckets = int(buckets)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` with bucket join settings, to avoid shuffling this table, which ``df`` usually joins."""
        return super().append(with_session_settings(df, _BUCKET_JOIN_SETTINGS))

    def compact(self, bucket_bytes: int = BYTES_PER_BUCKET) -> None:
        """Compact to one file per bucket, adding buckets if they exceed ``ROWS_PER_BUCKET`` or ``bucket_bytes``."""
        if parts := self.parts():
            df = self.read_parts(parts)
            required_buckets = math.ceil(
                max(
                    df.count() / ROWS_PER_BUCKET, estimate_size_bytes(df) / bucket_bytes
                )
            )
            self.buckets = max(self.buckets, min(required_buckets, _MAX_BUCKETS))
        super().compact()

    def _suffix(self) -> str:
        return f"-b{self.buckets}"

    def _read(self, version: Folder) -> DataFrame:
        with self._in_catalog(version, self._buckets(version)) as table_name:
            return self._spark.table(table_name)

    def _write(self, df: DataFrame, part: Folder) -> None:
        buckets = self._buckets(part.parent)
        with self._in_catalog(part.create(), buckets) as table_name:
            df.repartition(buckets, "symbol").write.insertInto(table_name)

    @staticmethod
    def _buckets(version: Folder) -> int:
        return int(version.name.rpartition("-b")[2])

    @contextmanager
    def _in_catalog(self, folder: Folder, buckets: int) -> Iterator[str]:
        """Temporarily register ``folder`` as an external table and yield its name.

        Spark only reads bucketing metadata from the catalog. Dropping an external table preserves its files.
        """
        table_name = f"barflow_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({self._file_schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)"
            f" CLUSTERED BY (symbol) SORTED BY (symbol, date) INTO {buckets} BUCKETS LOCATION :location",
            args={"location": folder.path},
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


class MergeOnReadTable(BucketedTable):
    """A bucketed table in which each row supersedes earlier rows with the same symbol and date.

    An upsert writes only the incoming rows. Reads select the latest revision within each bucket, without a
    shuffle, until :meth:`compact` removes the superseded rows.
    """

    def __init__(self, folder: Folder, schema: StructType, buckets: int | None = None):
        super().__init__(folder, schema, buckets)
        self._file_schema = StructType(
            [*schema, StructField("revision", IntegerType())]
        )

    def read(self) -> DataFrame:
        df = super().read()
        if len(self.parts()) > 1:
            rank_expr = (
                "rank() OVER (PARTITION BY symbol, date ORDER BY revision DESC) AS age"
            )
            df = df.selectExpr("*", rank_expr).filter("age = 1")
        return df.selectExpr(*self.schema.names)

    def read_with_superseded(self) -> DataFrame:
        """Read all rows, including those superseded since the last compaction."""
        return super().read().selectExpr(*self.schema.names)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must be unique on symbol and date, and return the upserted rows."""
        return self.append(df)

    def _add_part(self, df: DataFrame, version: Folder) -> Folder:
        return super()._add_part(
            df.withColumn("revision", lit(len(version.matching("part-*")))), version
        )
