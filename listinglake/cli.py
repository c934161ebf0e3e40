"""Run the monthly jobs and the ready-made queries from the command line."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from listinglake.datasets import DATASETS, Dataset
from listinglake.months import Month
from listinglake.plans.backfill import backfill_months
from listinglake.plans.combine import combine_datasets
from listinglake.plans.cycle import run_monthly_refresh, rebuild_histories
from listinglake.plans.extract import extract_month, report_stopped_pulls
from listinglake.plans.incremental import IncrementalHistory
from listinglake.plans.repair import fill_missing_coordinates, transcode_files
from listinglake.queries.catalog import QUERIES
from listinglake.session import start_session
from listinglake.sources import tables
from listinglake.sources.csv_folder import discover_files
from listinglake.sources.feed_client import FeedClient
from listinglake.sources.feed_log import FeedLog
from listinglake.sources.odata import pull_month
from listinglake.sources.storage import publish_table

TOKEN_ENV_VAR = "LISTINGLAKE_FEED_TOKEN"


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command, which reports through the log."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("listinglake").setLevel(logging.INFO)
    options.run(start_session(), options)


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export one month from the feed."""
    feed = _run_feed(spark, options)
    for dataset in _select_datasets(options):
        extract_month(
            feed,
            dataset,
            options.month,
            options.folder,
            options.single_file,
            require_complete=not options.allow_incomplete,
            ordered=options.ordered,
        )


def combine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the residential histories from the folder's monthly files."""
    combine_datasets(
        spark, options.folder, _select_datasets(options), options.single_file
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export one month, then build the histories again."""
    run_monthly_refresh(
        _run_feed(spark, options),
        options.month,
        options.folder,
        _select_datasets(options),
        options.single_file,
        require_complete=not options.allow_incomplete,
    )


def extend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add only the folder's new files to stored histories."""
    for dataset in _select_datasets(options):
        history = IncrementalHistory(spark, options.histories, dataset)
        history.add_new_files(discover_files(spark, options.folder, dataset.pattern))


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export many months from the table of records; run it again to go on after a stop."""
    records = tables.records(spark, options.tables)
    for dataset in _select_datasets(options):
        backfill_months(records, dataset, options.folder, options.months)


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all months from the table of records, then build the histories."""
    rebuild_histories(
        tables.records(spark, options.tables), options.folder, _select_datasets(options)
    )


def stopped(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the list of a month's pulls that stop early, with the feed's messages."""
    report = report_stopped_pulls(
        _run_feed(spark, options), options.output, (options.month,) * 2
    )
    report.show(truncate=60)


def recode(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the monthly files to another folder as UTF-8."""
    transcode_files(
        spark,
        options.folder,
        options.encoding,
        options.output,
        _select_datasets(options),
    )


def fill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write copies of the monthly files with missing coordinates taken from the postal code."""
    inputs = discover_files(spark, options.folder).inputs(_select_datasets(options))
    fill_missing_coordinates(inputs, options.output)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or save it as Parquet."""
    result = QUERIES[options.name](spark, options.tables)
    if options.output:
        publish_table(result, options.output)
    else:
        result.show(truncate=40)


def _select_datasets(options: argparse.Namespace) -> list[Dataset]:
    return [
        replace(dataset, prefix=getattr(options, f"{dataset.name}_prefix"))
        for dataset in DATASETS
        if options.dataset in (None, dataset.name)
    ]


def _run_feed(spark: SparkSession, options: argparse.Namespace) -> FeedLog:
    if options.tables:
        log = tables.read_feed_log(spark, options.tables)
        wanted = log.pulls["dataset"].isin(
            [dataset.name for dataset in _select_datasets(options)]
        )
        return replace(log, pulls=log.pulls.where(wanted))
    client = FeedClient(
        options.feed_url,
        os.environ.get(TOKEN_ENV_VAR, ""),
        page_size=options.page_size or None,
        connections=options.connections,
        other_origins=tuple(options.other_origins),
    )
    return pull_month(
        spark,
        client,
        _select_datasets(options),
        options.month,
        options.window_days,
        options.key_bounds,
    )


def _build_parser() -> argparse.ArgumentParser:
    which = argparse.ArgumentParser(add_help=False)
    which.add_argument(
        "--dataset", choices=[d.name for d in DATASETS], help="default: both"
    )
    for dataset in DATASETS:
        which.add_argument(
            f"--{dataset.name}-prefix",
            default=dataset.prefix,
            help="start of the file names",
        )

    folder = argparse.ArgumentParser(add_help=False, parents=[which])
    folder.add_argument("--folder", required=True, help="the folder of monthly CSVs")

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", required=True, help="where to write")

    single = argparse.ArgumentParser(add_help=False)
    single.add_argument(
        "--single-file", action="store_true", help="one file instead of parts"
    )

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--tables", required=True, help="the folder of Parquet tables")

    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument("--month", type=Month, required=True, metavar="YYYYMM")
    source = feed.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--feed-url", help=f"a live feed; its token is read from {TOKEN_ENV_VAR}"
    )
    source.add_argument(
        "--tables", help="a folder of Parquet tables with stored replies"
    )
    feed.add_argument(
        "--page-size", type=int, default=1000, help="0 leaves it to the feed"
    )
    feed.add_argument(
        "--connections", type=int, default=16, help="requests in flight at most"
    )
    feed.add_argument(
        "--other-origins",
        nargs="+",
        default=(),
        metavar="URL",
        help="further hosts whose links are followed; they get the token",
    )
    feed.add_argument(
        "--window-days", type=int, default=1, help="days asked for in one pull"
    )
    feed.add_argument(
        "--key-bounds",
        nargs="+",
        type=int,
        default=(),
        metavar="KEY",
        help="values of ListingKeyNumeric at which a busy day is cut into parallel pulls",
    )
    feed.add_argument(
        "--allow-incomplete",
        action="store_true",
        help="write the month even if a pull stopped",
    )

    parser = argparse.ArgumentParser(prog="listinglake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__, parents=parents, help=run.__doc__)
        added.set_defaults(run=run)
        return added

    command(extract, folder, feed, single).add_argument(
        "--ordered", action="store_true", help="sort the records as the feed sent them"
    )
    command(combine, folder, single)
    command(refresh, folder, feed, single)
    command(extend, folder).add_argument(
        "--histories", required=True, help="their folder"
    )
    command(backfill, folder, stored).add_argument(
        "--months", type=Month, nargs=2, metavar=("FIRST", "LAST")
    )
    command(rebuild, folder, stored)
    command(stopped, which, feed, output)
    command(recode, folder, output).add_argument(
        "--encoding",
        required=True,
        help="that of lines which are not UTF-8, such as windows-1252",
    )
    command(fill, folder, output)
    ready_made = command(query, stored)
    ready_made.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    ready_made.add_argument("--output", help="where to save the result")
    return parser
