"""Helpers for folders on Spark's configured file system and for scratch space shared by all executors."""

from __future__ import annotations

import copy
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barflow.session import with_session_settings

# Parquet options for staging files. Dictionary encoding costs more than it saves, and small row groups
# allow parallel reads even when only a few tasks wrote the data.
STAGING_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 * 2**20,
}
# Concurrent writers avoid a per-task sort. Each keeps one partition's file open and buffers one small row group.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_FINISHED = "_FINISHED"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self._created_here = False
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(os.fspath(path))
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Fully qualify the path: Spark's readers and catalog resolve relative paths against different directories.
        self.path: str = self._files.makeQualified(location).toString()
        if set(self.path) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read {self.path} as a pattern, not as the folder it was written to"
            )

    def __truediv__(self, name: str) -> Folder:
        return self._at(f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _at(self, path: str) -> Folder:
        clone = copy.copy(self)
        clone.path, clone._created_here = path, False
        return clone

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return self._at(self.path.rpartition("/")[0])

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def matching(self, pattern: str) -> list[Folder]:
        """Return the paths under this folder that match a glob pattern, sorted by path."""
        statuses = (
            self._files.globStatus(self._hadoop_path((self / pattern).path)) or []
        )
        return [
            self._at(path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def create(self) -> Folder:
        """Create the folder, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        if not self._files.mkdirs(self._hadoop_path(self.path)):
            raise OSError(f"cannot create {self.path}")
        self._created_here = True
        return self

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._files.createNewFile(self._hadoop_path(self.path))

    def move_to(self, target: Folder) -> None:
        if not self._files.rename(
            self._hadoop_path(self.path), self._hadoop_path(target.path)
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Only the instance that created the folder may delete it."""
        if not self._created_here:
            raise PermissionError(f"{self.path} was not created by this run")
        self._files.delete(self._hadoop_path(self.path), True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new, empty folder inside the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may go without that setting, and then uses the machine's temporary folder.
    """
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = f"file:{tempfile.gettempdir()}"
    folder = (
        Folder(spark, scratch_root) / f"barflow-{purpose}-{uuid.uuid4().hex}"
    ).create()
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders this thread creates in the ``with`` block when it exits, even on error.

    Lazily evaluated results still depend on their intermediate tables, so only the caller knows when cleanup is
    safe. Write or collect results inside the block.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a scratch folder and delete it when the ``with`` block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str] = ()
) -> DataFrame:
    """Recursively read the Parquet files in ``paths``, or return an empty DataFrame if no paths are given."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def materialise(
    df: DataFrame, folder: Folder, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to an empty folder and read it back. Unlike a cache, the result survives executor loss.

    If ``partition_by`` is set, the files are partitioned by that column, which is omitted from the result.
    """
    df.write.mode("append").options(**STAGING_WRITE_OPTIONS).parquet(
        folder.path, partitionBy=partition_by
    )
    file_schema = StructType(
        [field for field in df.schema if field.name != partition_by]
    )
    return read_parquet(df.sparkSession, file_schema, [folder.path])


def materialise_partitioned(
    df: DataFrame,
    folder: Folder,
    partition_by: str,
    metric_exprs: Sequence[str],
    max_records_per_file: int | None = None,
) -> tuple[DataFrame, dict]:
    """Run :func:`materialise`, partitioning the output by the low-cardinality column ``partition_by``.

    Return the full DataFrame, which supports partition pruning on ``partition_by``, and the values of the aggregates
    in ``metric_exprs`` keyed by name. The metrics are observed during the write, so they need no extra pass.
    """
    file_size_settings = (
        {"spark.sql.files.maxRecordsPerFile": str(max_records_per_file)}
        if max_records_per_file
        else {}
    )
    configured_df = with_session_settings(
        df, UNSORTED_WRITE_SETTINGS | file_size_settings
    )
    observation = Observation()
    materialise(
        configured_df.observe(observation, *map(expr, metric_exprs)),
        folder,
        partition_by,
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder.path), observation.get


def materialise_to_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` in a new scratch folder, which is kept until an enclosing :func:`scratch_scope` exits."""
    return materialise(df, create_scratch_folder(df.sparkSession, purpose))


def read_or_compute(folder: Folder, compute: Callable[[], DataFrame]) -> DataFrame:
    """Read a previous run's completed output from ``folder``, or call ``compute`` and materialise its result there.

    Each attempt writes to its own subfolder and adds a completion marker last, so partial output is never read.
    """
    if completion_markers := folder.matching(f"attempt-*/{_FINISHED}"):
        return folder.spark.read.parquet(completion_markers[0].parent.path)
    attempt_folder = (folder / f"attempt-{uuid.uuid4().hex}").create()
    try:
        with scratch_scope():
            result_df = materialise(compute(), attempt_folder)
    except Exception:
        attempt_folder.remove()
        raise
    (attempt_folder / _FINISHED).touch()
    return result_df
