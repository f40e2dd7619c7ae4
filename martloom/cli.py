"""Command-line interface to refresh, follow, load, extract, snapshot and query a warehouse."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from martloom.plans.domain import Domain
from martloom.plans.general.models import CALENDAR, General, extend_calendar
from martloom.plans.operations.warehouse import DOMAINS, refresh_warehouse
from martloom.plans.refresh import refresh_domain
from martloom.plans.serving.statements import query_warehouse
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.privacy import write_extracts
from martloom.session import build_session
from martloom.sources.deliveries import load_rows
from martloom.sources.footers import SchemaMismatch, validate_file_schemas
from martloom.sources.landing import (
    PROCESSED_LINES_TABLE,
    TARGET_ID_COLUMNS,
    count_lines_by_file,
    load_deliveries,
)
from martloom.sources.raw import reserve_identities, table_file_name
from martloom.sources.scratch import releasing_scratch
from martloom.sources.store import NotFound, Store
from martloom.streaming.feeds import MAX_FILE_AGE_DAYS, read_feed
from martloom.streaming.marts import maintain_marts

Options = argparse.Namespace


def _open_store(spark: SparkSession, options: Options) -> Store:
    store = Store(spark, f"{options.warehouse}/{options.domain}")
    return store.sandbox(options.sandbox) if options.sandbox else store


def _load_published_domain(spark: SparkSession, options: Options) -> Domain:
    return DOMAINS[options.domain].published(
        _open_store(spark, options).current(), options.input
    )


def _refresh_all(spark: SparkSession, options: Options) -> None:
    """Refresh several domains in order. Rerun the same command to resume a stopped run."""
    if refresh_warehouse(
        spark,
        options.domains,
        options.input,
        options.warehouse,
        options.as_of,
        options.stop_after,
    ):
        print("All domains are published.")
    else:
        print(f"Stopped after {options.stop_after}; run again to finish.")


def _refresh(spark: SparkSession, options: Options) -> None:
    """Rebuild one domain's marts and publish them together."""
    store = _open_store(spark, options)
    refresh_domain(
        DOMAINS[options.domain].from_store(
            store.current(), options.input, options.as_of
        ),
        store,
    )
    published_version = store.current()
    published_version.row_counts().show(len(published_version.tables), truncate=False)


def _follow(spark: SparkSession, options: Options) -> None:
    """Continuously refresh one domain's marts as files arrive in its input directories."""
    domain_cls = DOMAINS[options.domain]
    feeds = {
        feed: read_feed(
            spark, options.input, feed, options.files_per_batch, options.days
        )
        for feed in domain_cls.feeds
    }
    store = _open_store(spark, options)
    query = maintain_marts(
        domain_cls,
        feeds,
        store,
        as_of=options.as_of,
        freshness=options.every,
        drain=options.drain,
    )
    query.awaitTermination()


def _load(spark: SparkSession, options: Options) -> None:
    """Load a domain's delivered lines into its stored raw tables and quarantine invalid records."""
    version = _open_store(spark, options).current()
    load_deliveries(
        version,
        options.input,
        [
            table
            for table in TARGET_ID_COLUMNS
            if table in DOMAINS[options.domain].feeds
        ],
    )
    version.publish()
    report_df = count_lines_by_file(version.read(PROCESSED_LINES_TABLE)).orderBy(
        "file_name", ascending=False
    )
    print(*report_df.columns, sep="\t")
    for row in report_df.toLocalIterator():
        print(*row, sep="\t")


def _load_rows(spark: SparkSession, options: Options) -> None:
    """Load Parquet files of typed rows into any of a domain's raw tables."""
    version = _open_store(spark, options).current()
    dfs_by_table = {}
    for table in options.tables:
        if table not in DOMAINS[options.domain].feeds:
            raise NotFound(f"The {options.domain} domain has no raw table {table!r}")
        dfs_by_table[table] = spark.read.parquet(
            f"{options.delivery}/{table_file_name(table)}", mergeSchema=True
        )
        validate_file_schemas(
            spark, table, dfs_by_table[table].inputFiles(), optional=["raw_sk"]
        )
    reserve_identities(version, options.input, dfs_by_table)
    load_rows(version, dfs_by_table, options.label)
    version.publish()


def _extend_calendar(spark: SparkSession, options: Options) -> None:
    """Add a date range to the stored raw calendar."""
    version = _open_store(spark, options).current()
    reserve_identities(version, options.input, [CALENDAR])
    extend_calendar(version, options.first_day, options.last_day, options.load_ts)
    version.publish()


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Label a domain's current tables as a rollback point."""
    _open_store(spark, options).snapshot(options.label)


def _restore(spark: SparkSession, options: Options) -> None:
    """Roll all of a domain's stored tables back to a snapshot."""
    _open_store(spark, options).restore(options.label)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact a table fragmented by loads or merges into one directory to speed up reads."""
    version = _open_store(spark, options).current()
    version.compact(options.table)
    version.publish()


def _list_unused_folders(spark: SparkSession, options: Options) -> None:
    """List table directories not referenced by any recent version, snapshot or sandbox. Nothing is deleted."""
    print(*_open_store(spark, options).unused_folders(options.keep_versions), sep="\n")


def _export_masked(spark: SparkSession, options: Options) -> None:
    """Export a workforce table or model once per access level, masked for the given roles."""
    write_extracts(
        _load_published_domain(spark, options),
        options.model,
        options.roles,
        options.output,
    )


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Query domain and shared raw tables and models with the given role's access rules applied."""
    stores = _open_store(spark, options), Store(
        spark, f"{options.warehouse}/{General.name}"
    )
    result_df = query_warehouse(
        options.statement, options.role, DOMAINS[options.domain], *stores, options.input
    )
    result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("martloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, reads_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="output root, with one folder per domain"
        )
        if reads_input:
            subparser.add_argument(
                "--input",
                required=True,
                help="folder of raw tables, each as <table>.parquet",
            )
        return subparser

    def add_domain_command(
        name: str, handler: Callable, fixed_domain: str = "", reads_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, reads_input)
        if fixed_domain:
            subparser.set_defaults(domain=fixed_domain)
        else:
            subparser.add_argument("domain", choices=DOMAINS)
        subparser.add_argument(
            "--sandbox",
            help="work on the copy of this name, which is made on first use",
        )
        return subparser

    subparser = add_command("refresh-all", _refresh_all)
    subparser.add_argument(
        "--domains", nargs="+", choices=DOMAINS, default=list(DOMAINS)
    )
    subparser.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    subparser.add_argument("--stop-after", metavar="MART")

    subparser = add_domain_command("refresh", _refresh)
    subparser.add_argument("--as-of", type=date.fromisoformat, default=date.today())

    subparser = add_domain_command("follow", _follow)
    subparser.add_argument(
        "--as-of", type=date.fromisoformat, help="default: the day of each refresh"
    )
    subparser.add_argument(
        "--every", help="such as '10 minutes'; default: the domain's freshness target"
    )
    subparser.add_argument(
        "--drain",
        action="store_true",
        help="take in what has arrived, refresh once and end",
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--remember-days",
        dest="days",
        type=int,
        default=MAX_FILE_AGE_DAYS,
        help="older files are skipped",
    )

    add_domain_command("load", _load)

    subparser = add_domain_command("load-rows", _load_rows)
    subparser.add_argument("tables", nargs="+")
    subparser.add_argument(
        "--delivery",
        required=True,
        help="folder of the new rows, each table as <table>.parquet",
    )
    subparser.add_argument(
        "--label",
        help="column that identifies a row at its source, so that none is loaded twice",
    )

    subparser = add_domain_command(
        "calendar", _extend_calendar, fixed_domain=General.name
    )
    subparser.add_argument("first_day", type=date.fromisoformat)
    subparser.add_argument("last_day", type=date.fromisoformat)
    subparser.add_argument(
        "--load-ts", type=datetime.fromisoformat, help="default: now"
    )

    add_domain_command("snapshot", _snapshot, reads_input=False).add_argument("label")
    add_domain_command("restore", _restore, reads_input=False).add_argument("label")
    add_domain_command("compact", _compact, reads_input=False).add_argument("table")
    add_domain_command("unused", _list_unused_folders, reads_input=False).add_argument(
        "--keep-versions", type=int, default=10
    )

    subparser = add_domain_command(
        "extract", _export_masked, fixed_domain=Workforce.name
    )
    subparser.add_argument("model")
    subparser.add_argument("--roles", nargs="+", required=True)
    subparser.add_argument("--output", required=True)

    subparser = add_domain_command("sql", _run_sql)
    subparser.add_argument("statement")
    subparser.add_argument("--role", default="analyst")
    subparser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with releasing_scratch(spark):
            options.run(spark, options)
    except (FileExistsError, NotFound, SchemaMismatch) as exc:
        raise SystemExit(f"martloom: {exc}") from exc
