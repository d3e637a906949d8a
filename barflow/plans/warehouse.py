"""Warehouse tables for a single deployment."""

from dataclasses import astuple

from pyspark.sql import DataFrame

from barflow import schemas
from barflow.operators.indicators import DEFAULT_PERIODS, Periods
from barflow.schemas import ANALYSIS_TABLE, BAR_KEY, PRICE_TABLE
from barflow.sources.folders import Folder
from barflow.sources.jdbc import Database, JdbcTable
from barflow.sources.tables import (
    BYTES_PER_BUCKET,
    BucketedTable,
    ParquetTable,
    MergeOnReadTable,
    Table,
)


class Warehouse:
    """The price and analysis tables, plus quarantine tables for failed responses and rejected entries.

    All four are stored in ``folder``, unless a ``database`` is given for the first two. A new warehouse starts with
    ``buckets`` buckets (one per core by default), and :meth:`compact` adds more as it grows. Non-default ``periods``
    use a separate analysis table, so a refresh never mixes indicator definitions. If ``audited`` is set, each
    analysis row also has an ``id`` and a ``processed_at`` timestamp.
    """

    prices: BucketedTable | JdbcTable
    analysis: MergeOnReadTable | JdbcTable

    def __init__(
        self,
        folder: Folder,
        *,
        database: Database | None = None,
        buckets: int | None = None,
        periods: Periods = DEFAULT_PERIODS,
        audited: bool = False,
    ):
        self.spark = folder.spark
        self.periods = periods
        self._on_files = database is None
        analysis_name = ANALYSIS_TABLE
        if periods != DEFAULT_PERIODS:
            analysis_name = "_".join([analysis_name, *map(str, astuple(periods))])
        analysis_schema = (
            schemas.with_audit_fields(periods.schema) if audited else periods.schema
        )
        if self._on_files:
            self.prices = BucketedTable(folder / PRICE_TABLE, schemas.BARS, buckets)
            self.analysis = MergeOnReadTable(
                folder / analysis_name, analysis_schema, self.prices.buckets
            )
        else:
            self.prices = JdbcTable(self.spark, database, PRICE_TABLE, schemas.BARS)
            self.analysis = JdbcTable(
                self.spark, database, analysis_name, analysis_schema
            )
        self.failed_responses = ParquetTable(
            folder / "failed_responses", schemas.FAILED_RESPONSES
        )
        self.rejected_entries = ParquetTable(
            folder / "rejected_entries", schemas.REJECTED_ENTRIES
        )

    @property
    def tables(self) -> dict[str, Table]:
        return {
            PRICE_TABLE: self.prices,
            ANALYSIS_TABLE: self.analysis,
            "failed_responses": self.failed_responses,
            "rejected_entries": self.rejected_entries,
        }

    def unanalysed_bars(self) -> DataFrame | None:
        """Return the stored bars not yet in the analysis table, or ``None`` if a full rebuild is required.

        With file storage, each load adds a part to the price table and the analysis table records the parts it has
        processed, so only new bars are read. With a database, the two tables are anti-joined on their keys.
        """
        if self._on_files:
            loaded = self.prices.parts()
            processed = self.analysis.marks()
            return (
                self.prices.read_parts(loaded - processed)
                if processed and processed <= loaded
                else None
            )
        analysed = self.analysis.read()
        return (
            None
            if analysed.isEmpty()
            else self.prices.read().join(analysed, list(BAR_KEY), "left_anti")
        )

    def mark_analysed(self) -> None:
        """Mark all loads so far as processed into the analysis table."""
        if self._on_files:
            self.analysis.mark(self.prices.parts())

    def reset(self) -> None:
        """Reset every table to an empty table with its schema."""
        # Reset prices last, so an interruption cannot leave orphaned analysis rows.
        for table in reversed(self.tables.values()):
            table.reset()

    def compact(self, bucket_bytes: int = BYTES_PER_BUCKET) -> list[str]:
        """Compact the small files written by loads into buckets of up to roughly ``bucket_bytes`` of bar data.

        Returns the superseded folders, which are no longer needed.
        """
        self.failed_responses.compact()
        self.rejected_entries.compact()
        if self._on_files:
            up_to_date = self.analysis.marks() == self.prices.parts()
            self.prices.compact(bucket_bytes)
            self.analysis.buckets = self.prices.buckets
            self.analysis.replace(self.analysis.read())
            if up_to_date:
                self.mark_analysed()
        parquet_tables = [
            table for table in self.tables.values() if isinstance(table, ParquetTable)
        ]
        return [folder for table in parquet_tables for folder in table.superseded()]

    def create_views(self) -> None:
        """Register the current state of each table as a temporary view of the same name for ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
