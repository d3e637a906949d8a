"""Fetch, store, analyse and serve daily bars.

The quote service's key is read from BARFLOW_API_KEY, and a database login from BARFLOW_DB_USER and
BARFLOW_DB_PASSWORD, so that none of them shows in a process list.
"""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas
from barflow.operators import monitoring
from barflow.operators.indicators import DEFAULT_PERIODS, Periods
from barflow.operators.loading import with_total_row
from barflow.plans import analysis, dashboard, loading, recovery
from barflow.plans.warehouse import Warehouse
from barflow.queries.catalogue import all_queries
from barflow.session import get_session
from barflow.sources.folders import Folder, read_parquet, scratch_scope
from barflow.sources.jdbc import Database
from barflow.sources.landing import Landing
from barflow.sources.quote_service import QuoteService
from barflow.sources.tables import ParquetTable
from barflow.streaming.jobs import load_continuously

Results = dict[str, DataFrame]


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    database = None
    if args.jdbc_url:
        login = {
            "user": os.environ.get("BARFLOW_DB_USER"),
            "password": os.environ.get("BARFLOW_DB_PASSWORD"),
        }
        database = Database(
            args.jdbc_url, {name: value for name, value in login.items() if value}
        )
    periods = Periods(*args.periods) if args.periods else DEFAULT_PERIODS
    folder = Folder(spark, args.warehouse)
    return Warehouse(
        folder,
        database=database,
        buckets=args.buckets,
        periods=periods,
        audited=args.audit,
    )


def _build_landing(spark: SparkSession, args: argparse.Namespace) -> Landing:
    return Landing(Folder(spark, args.landing))


def _read_watchlist(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.symbols:
        return spark.createDataFrame(
            [(symbol,) for symbol in args.symbols], schemas.WATCHLIST
        )
    return spark.read.schema(schemas.WATCHLIST).parquet(args.watchlist)


def _reset(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Create the warehouse's tables, or empty them."""
    _build_warehouse(spark, args).reset()
    return {}


def _compact(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Merge the warehouse's small files, and list the folders that can then be deleted."""
    print("No longer needed:", *_build_warehouse(spark, args).compact(), sep="\n")
    return {}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Fetch every watched symbol, land the responses and store their new bars."""
    service = QuoteService(
        args.url,
        os.environ["BARFLOW_API_KEY"],
        connections=args.connections,
        pause=args.pause,
    )
    watchlist = _read_watchlist(spark, args)
    landing = _build_landing(spark, args)
    report = loading.ingest(
        watchlist, service, landing, _build_warehouse(spark, args), args.run
    )
    return {"report": _sort_report(report)}


def _load(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Store the new bars of responses that are already landed."""
    report = loading.load_responses(
        _build_landing(spark, args).read(args.run), _build_warehouse(spark, args)
    )
    return {"report": _sort_report(with_total_row(report))}


def _sort_report(report: DataFrame) -> DataFrame:
    """The total and then the failures, so that they show however long the report is."""
    return report.orderBy("status", "symbol")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Store the absent bars of an existing price table or of an archive of raw entries."""
    warehouse = _build_warehouse(spark, args)
    if args.prices:
        saved = loading.import_prices(
            spark.read.schema(schemas.NUMBERED_BARS).parquet(args.prices), warehouse
        )
    else:
        archive = spark.read.schema(schemas.RAW_ENTRIES).parquet(args.archive)
        if args.rejects:
            loading.quarantine_archive(
                archive,
                ParquetTable(Folder(spark, args.rejects), schemas.REJECTED_ENTRIES),
            )
        saved = loading.backfill(archive, warehouse)
    return {"saved": saved.selectExpr("count(*) AS rows_saved")}


def _analyse(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Bring the analysis table up to date with the price table."""
    warehouse = _build_warehouse(spark, args)
    if args.full:
        analysis.rebuild_analysis(warehouse)
    else:
        print(f"analysis table {analysis.refresh_analysis(warehouse).value}")
    return {"analysis": warehouse.analysis.read()}


def _follow(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Load whatever has landed since the last time, and refresh the analysis table."""
    writer = load_continuously(
        _build_landing(spark, args).stream(),
        _build_warehouse(spark, args),
        args.checkpoint,
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    return {}


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Empty the warehouse and rebuild it from the landed responses."""
    snapshot = recovery.rebuild_from_landing(
        _build_landing(spark, args), _build_warehouse(spark, args)
    )
    return {"snapshot": snapshot.orderBy("symbol")}


def _health(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Report on the quote service by the hour, and list the symbols to request again."""
    responses = _build_landing(spark, args).read()
    return {
        "hourly_health": monitoring.hourly_health(responses).orderBy(
            "hour_start", ascending=False
        ),
        "retry_queue": monitoring.retry_queue(
            _read_watchlist(spark, args), responses
        ).orderBy("symbol"),
    }


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Produce the datasets of one dashboard page."""
    analysed = _build_warehouse(spark, args).analysis.read()
    if analysed.isEmpty():
        raise SystemExit(
            "the analysis table is empty: run 'ingest' and 'analyse' first"
        )
    colours = read_parquet(spark, schemas.SYMBOL_COLOURS, args.colours)
    return dashboard.build_page(analysed, colours, args.symbol, *args.dates)._asdict()


def _query(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run a ready-made query over a folder of input tables."""
    return {args.name: all_queries()[args.name](spark, args.data_dir)}


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )
    common.add_argument(
        "--output", metavar="FOLDER", help="write the whole results here, as Parquet"
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="or print this many rows of each",
    )

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", metavar="FOLDER", required=True, help="where the tables are kept"
    )
    warehouse.add_argument(
        "--jdbc-url", help="keep the price and analysis tables in this database"
    )
    warehouse.add_argument(
        "--buckets", type=int, help="buckets of tables that are created or replaced"
    )
    warehouse.add_argument(
        "--audit",
        action="store_true",
        help="give analysis rows an id and a processing time",
    )
    warehouse.add_argument(
        "--periods",
        type=int,
        nargs=5,
        metavar=("FAST", "SLOW", "RSI", "SHORT", "LONG"),
        help="frames, in bars",
    )

    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing",
        metavar="FOLDER",
        required=True,
        help="where raw responses are kept",
    )

    watchlist = argparse.ArgumentParser(add_help=False)
    listed = watchlist.add_mutually_exclusive_group(required=True)
    listed.add_argument("--symbols", nargs="+", metavar="SYMBOL")
    listed.add_argument(
        "--watchlist", metavar="PARQUET", help="a table with a symbol column"
    )

    parser = argparse.ArgumentParser(prog="barflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable[..., Results], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        options = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=[*parents, common]
        )
        options.set_defaults(job=job)
        return options

    command(_reset, warehouse)
    command(_compact, warehouse)

    options = command(_ingest, watchlist, landing, warehouse)
    options.add_argument("--url", required=True, help="the quote service's address")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H%M%S")
    options.add_argument(
        "--run",
        default=now,
        help="the run's name, by default the time; repeat one to resume it",
    )
    options.add_argument("--connections", type=int, help="requests at a time")
    options.add_argument(
        "--pause",
        type=float,
        default=0.0,
        help="seconds between a connection's requests",
    )

    command(_load, landing, warehouse).add_argument("--run", help="load this run only")

    options = command(_backfill, warehouse)
    options.add_argument(
        "--rejects", metavar="FOLDER", help="keep the archive's invalid entries here"
    )
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--prices", metavar="PARQUET", help="typed bars with an id")
    source.add_argument("--archive", metavar="PARQUET", help="raw entries")

    command(_analyse, warehouse).add_argument(
        "--full", action="store_true", help="recompute every row"
    )

    options = command(_follow, landing, warehouse)
    options.add_argument(
        "--checkpoint", metavar="FOLDER", required=True, help="where progress is kept"
    )
    options.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )

    command(_rebuild, landing, warehouse)
    command(_health, watchlist, landing)

    options = command(_dashboard, warehouse)
    options.add_argument("--symbol", help="by default the first in sort order")
    options.add_argument(
        "--dates", type=date.fromisoformat, nargs=2, metavar=("FROM", "TO"), default=()
    )
    options.add_argument(
        "--colours",
        nargs=1,
        metavar="PARQUET",
        default=(),
        help="a symbol and colour table",
    )

    options = command(_query)
    options.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    options.add_argument("data_dir", metavar="FOLDER")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, or in the process's arguments."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job is _ingest and not os.environ.get("BARFLOW_API_KEY"):
        parser.error("set BARFLOW_API_KEY to the quote service's key")
    spark = get_session(
        {
            key: value
            for key, _, value in (setting.partition("=") for setting in args.conf)
        }
    )
    with scratch_scope():
        for name, result in args.job(spark, args).items():
            if args.output:
                result.write.parquet(f"{args.output}/{name}")
            else:
                print(name)
                result.show(args.show, truncate=60)
