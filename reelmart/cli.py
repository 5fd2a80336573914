"""Load film-catalogue CSV files, build and refresh a star schema from them, and report on it."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.build import build_from_csv, build_from_tables, build_star
from reelmart.plans.dashboard import publish_dashboard
from reelmart.plans.refresh import refresh_star
from reelmart.quality.reconciliation import staged_row_outcomes
from reelmart.session import build_session
from reelmart.sources.arrivals import file_arrivals
from reelmart.sources.catalogue import Catalogue, Deliveries
from reelmart.sources.csv_source import CsvSource
from reelmart.sources.loading import (
    OnBadLine,
    load_uploads,
    recover_quarantined_lines,
    upload_formats,
)
from reelmart.star.dimensions import Grain
from reelmart.storage.warehouse import PARTS, Warehouse, WarehouseError
from reelmart.streaming import deliveries, uploads
from reelmart.streaming.sink import Pace

QUERY_MODULES = (
    "sources.queries",
    "sources.previews",
    "star.queries",
    "star.extracts",
    "plans.queries",
    "plans.steps",
    "quality.queries",
    "analytics.queries",
    "network.queries",
    "models.queries",
    "streaming.queries",
)

_MAX_DISPLAY_ROWS = 40


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions that take a session and a data directory and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (import_module(f"reelmart.{name}") for name in QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
        and function.__module__ == module.__name__
    }


def _open_warehouse(
    spark: SparkSession, args: argparse.Namespace, read_only: bool = False
) -> Warehouse:
    return Warehouse(spark, args.database, args.location, read_only)


def _print_tables(warehouse: Warehouse) -> None:
    for name, snapshot in sorted(warehouse.tables.items()):
        print(f"{warehouse.database}.{name}: {snapshot.row_count} rows")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV uploads into the six staging tables."""
    warehouse = _open_warehouse(spark, args)
    source = CsvSource(spark, args.csv, allow_missing=args.allow_missing)
    formats = upload_formats(multiline=args.multiline)
    if args.default_format:
        formats = dict.fromkeys(
            formats, replace(source.default_format, multiline=args.multiline)
        )
    load_uploads(source, warehouse, formats, OnBadLine(args.on_bad_line))
    _print_tables(warehouse)


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reparse quarantined lines with the source's default format and move the valid ones to the staging tables."""
    for table, recovered_count in recover_quarantined_lines(
        _open_warehouse(spark, args)
    ).items():
        print(f"{table.file_name}: {recovered_count} lines recovered")


def _arrivals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count source files by status and show the first missing, unexpected or empty files."""
    arrivals_df = file_arrivals(CsvSource(spark, args.csv))
    arrivals_df.groupBy("status").count().orderBy("status").show()
    arrivals_df.filter("status <> 'arrived'").orderBy("upload", "file_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the star schema from CSV uploads, typed tables or, by default, the data staged by `load` or `follow`."""
    options = {
        name: vars(args)[name]
        for name in ("refreshable", "parts", "overwrite", "resume")
    }
    options["grain"] = Grain(args.grain)
    if args.csv:
        options |= dict(multiline=args.multiline, allow_missing=args.allow_missing)
        options["on_bad_line"] = OnBadLine(args.on_bad_line)
        _print_tables(
            build_from_csv(spark, args.csv, args.database, args.location, **options)
        )
    elif args.data:
        _print_tables(
            build_from_tables(
                Catalogue.read(spark, args.data),
                _open_warehouse(spark, args),
                **options,
            )
        )
    else:
        _print_tables(build_star(_open_warehouse(spark, args), **options))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a folder of incremental updates to a refreshable star schema."""
    refresh_star(_open_warehouse(spark, args), Deliveries.read(spark, args.data)).show(
        truncate=False
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile every staging table row against a stored star schema."""
    outcomes = staged_row_outcomes(
        Catalogue.read(spark, args.data),
        _open_warehouse(spark, args, read_only=True).read,
    )
    outcomes.orderBy("table_name", "outcome").show(_MAX_DISPLAY_ROWS, truncate=False)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store and print the five dashboard reports."""
    publish_dashboard(_open_warehouse(spark, args), args.strict).orderBy(
        "report", "place"
    ).show(_MAX_DISPLAY_ROWS, False)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the inbox folder."""
    warehouse = _open_warehouse(spark, args)
    config = Pace(interval=args.every)
    staged = (
        Catalogue.read(spark, args.data)
        if args.data
        else Catalogue(lambda table: warehouse.read(table.name))
    )
    movies_dir, names_dir, ratings_dir = (
        f"{args.inbox}/{kind}_updates" for kind in ("movie", "name", "rating")
    )
    streams = {
        "uploads": lambda: uploads.start_upload_stream(warehouse, args.inbox, config),
        "countries": lambda: deliveries.follow_countries(
            warehouse, staged.movies, movies_dir, config
        ),
        "directors": lambda: deliveries.follow_directors(
            warehouse, staged, names_dir, config
        ),
        "ratings": lambda: deliveries.follow_ratings(warehouse, ratings_dir, config),
        "genre-activity": lambda: deliveries.follow_genre_activity(
            warehouse, staged.genres, ratings_dir, config
        ),
        "early-ratings": lambda: deliveries.follow_early_ratings(
            warehouse, movies_dir, ratings_dir, config
        ),
    }
    streams[args.stream]().awaitTermination()
    _print_tables(warehouse)


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a database's tables and any folders they no longer reference."""
    warehouse = _open_warehouse(spark, args, read_only=True)
    _print_tables(warehouse)
    for folder in warehouse.unused_folders():
        print(f"unused: {folder}")


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of dropped and replaced tables that are past the retention period, one per line."""
    for folder in _open_warehouse(spark, args, read_only=True).expired_folders(
        timedelta(hours=args.retention_hours)
    ):
        print(folder)


def _query_name(name: str) -> str:
    if name not in discover_queries():
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; `reelmart list` shows them all"
        )
    return name


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, needs_db: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_db:
            subparser.add_argument("--database", required=True)
            subparser.add_argument(
                "--location",
                help="the database's folder, if the catalog does not remember it",
            )
        return subparser

    load = add_command("load", _load)
    build = add_command("build", _build)
    load.add_argument("--csv", required=True, help="folder of CSV uploads")
    source_group = build.add_mutually_exclusive_group()
    source_group.add_argument("--csv", help="folder of CSV uploads")
    source_group.add_argument(
        "--data", help="folder of the six staging tables as Parquet"
    )
    for subparser in (load, build):
        subparser.add_argument(
            "--on-bad-line",
            choices=[choice.value for choice in OnBadLine],
            default="quarantine",
        )
        subparser.add_argument(
            "--multiline", action="store_true", help="allow line breaks inside quotes"
        )
        subparser.add_argument(
            "--allow-missing",
            action="store_true",
            help="take a table without any file as empty",
        )
    load.add_argument(
        "--default-format",
        action="store_true",
        help="skip no header, and read NULL and '' as null",
    )
    build.add_argument(
        "--grain", choices=[grain.value for grain in Grain], default="conformed"
    )
    build.add_argument(
        "--refreshable", action="store_true", help="keep what a later refresh needs"
    )
    build.add_argument(
        "--parts",
        type=int,
        default=PARTS,
        help="parts that a refresh can rewrite one by one",
    )
    build.add_argument(
        "--overwrite", action="store_true", help="replace an existing star"
    )
    build.add_argument(
        "--resume", action="store_true", help="go on with a build that stopped"
    )

    add_command("arrivals", _arrivals, needs_db=False).add_argument(
        "--csv", required=True, help="folder of CSV uploads"
    )
    add_command("retry", _retry)
    add_command("tables", _tables)
    add_command("expired", _expired).add_argument(
        "--retention-hours", type=float, default=7 * 24
    )
    add_command("reconcile", _reconcile).add_argument(
        "--data", required=True, help="folder of the six staging tables"
    )
    add_command("refresh", _refresh).add_argument(
        "--data", required=True, help="folder of the four update tables"
    )
    add_command("dashboard", _dashboard).add_argument(
        "--strict", action="store_true", help="fail on unreadable takings"
    )

    follow = add_command("follow", _follow)
    stream_names = [
        "uploads",
        "countries",
        "directors",
        "ratings",
        "genre-activity",
        "early-ratings",
    ]
    follow.add_argument("stream", choices=stream_names)
    follow.add_argument(
        "--inbox",
        required=True,
        help="folder of uploads, or parent of the <kind>_updates folders",
    )
    follow.add_argument(
        "--data",
        help="folder of the staging tables to start from; by default the database's own",
    )
    follow.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    query = add_command("query", _query, needs_db=False)
    query.add_argument("name", type=_query_name)
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument(
        "--output",
        help="new folder for the whole result, instead of printing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (WarehouseError, AnalysisException) as error:
        print(f"reelmart: {error}", file=sys.stderr)
        return 1
    return 0
