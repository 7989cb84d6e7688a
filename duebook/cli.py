"""Lending-portfolio analytics on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import (
    export,
    load,
    loan_stats,
    merge,
    origination,
    posting,
    publish,
    reporting,
)
from duebook.models import defaults, misses
from duebook.policy import BOOK_DATE
from duebook.registry import AREAS, get_all_queries, get_area_queries
from duebook.session import build_session
from duebook.sources.folder import DataFolder, write_book
from duebook.sources.jdbc import Database, read_jdbc
from duebook.sources.store import TableStore

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

BOOK_HELP = "folder that holds the book"
EXTRACT_HELP = "folder that holds the three staged tables"
TARGET_HELP = "folder that the job writes to"

SCORERS: dict[str, Callable[[DataFolder, str], DataFrame]] = {
    "default_model": lambda data, model_path: defaults.score_default_model(
        data.loans, data.customers, model_path
    ),
    "default_reason_codes": lambda data, model_path: defaults.default_reason_codes(
        data.loans, data.customers, model_path
    ),
    "early_behaviour_model": lambda data, model_path: defaults.score_early_behaviour_model(
        *data.book, model_path
    ),
    "next_miss_model": lambda data, model_path: misses.score_next_miss_model(
        misses.build_instalment_history(data.loans, data.payments), model_path
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result or write it to ``--output``."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _print_queries()
        return
    result = options.command(build_session(), options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a registered query (see the list command)."""
    query = get_all_queries().get(options.query)
    if query is None:
        raise SystemExit(f"There is no query {options.query}; see the list command")
    forwarded_options = ("target", "interval", "as_of")
    kwargs = {
        name: value for name in forwarded_options if (value := getattr(options, name))
    }
    unsupported = [
        name for name in kwargs if name not in inspect.signature(query).parameters
    ]
    if unsupported:
        raise SystemExit(
            f"{options.query} takes no --{unsupported[0].replace('_', '-')}"
        )
    return query(spark, options.data, **kwargs)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a raw extract as a new book, replacing the previous load."""
    return load.load_book(spark, options.extract, options.target)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert a raw extract into a stored book."""
    seed = DataFolder(spark, options.seed).book if options.seed else None
    return merge.merge_extract(
        DataFolder(spark, options.extract).extract, options.target, seed
    )


def _post(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Post a payment feed to a book's ledger and close matured loans."""
    book = DataFolder(spark, options.book).book
    events = DataFolder(spark, options.feed).events
    return posting.post_payment_feed(book, events, options.target, options.as_of)


def _show_rejects(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the records rejected by the last load or merge."""
    return load.read_rejects(spark, options.book)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the ten risk reports for a book in a folder or a published database."""
    if options.database:
        return reporting.report_on_database(spark, options.database, options.target)
    return reporting.report_pack(spark, options.book, options.target)


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the ten risk reports for a published database as CSV, one folder per report name."""
    return export.headline_figures(
        export.export_reports(spark, options.database, options.target)
    )


def _load_and_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a raw extract and write the ten risk reports for it."""
    return reporting.load_and_report(spark, options.extract, options.target)


def _originate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store bookings as numbered loans with their repayment schedules to date."""
    data = DataFolder(spark, options.data)
    return origination.build_loan_book(
        data.bookings, data.customers, options.target, options.as_of
    )


def _refresh_stats(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a batch of new ledger rows into the stored per-loan statistics."""
    payments = DataFolder(spark, options.data).payments
    loan_stats.refresh_loan_stats(payments, options.target, options.batch)
    return loan_stats.read_loan_stats(spark, options.target)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score with a model that an earlier run saved to its --target, without retraining."""
    return SCORERS[options.query](DataFolder(spark, options.data), options.model)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the book as a database in the session catalog."""
    book = DataFolder(spark, options.book).book
    return publish.publish_database(
        book, options.database, options.target, options.replace
    )


def _to_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy the book into a relational database, and verify the copy."""
    return publish.copy_to_database(
        DataFolder(spark, options.book).book, _load_database_config(options)
    )


def _from_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import a book from a relational database."""
    return publish.control_totals(
        write_book(read_jdbc(spark, _load_database_config(options)), options.target)
    )


def _show_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a table written by a job, such as a report."""
    return TableStore(spark, options.store).read(options.table)


def _print_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print each stored table's current Parquet folders and any excluded files in them."""
    store = TableStore(spark, options.store)
    for name in store.names:
        excluded_files = (f"!{file}" for file in store.left_out(name))
        print(name, *store.locations(name), *excluded_files, sep="\t")


def _list_obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders and manifests of a job's output that are no longer in use."""
    store = TableStore(spark, options.store)
    for path in (*store.obsolete_folders(), *store.obsolete_manifests()):
        print(path)


def _load_database_config(options: argparse.Namespace) -> Database:
    return Database(**json.loads(Path(options.connection).read_text(encoding="utf-8")))


def _print_queries() -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("duebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List all queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print without --output"
        )
        return subparser

    run_parser = add_command("run", _run_query, data="folder that holds the tables")
    run_parser.add_argument("query", help="name of the query")
    run_parser.add_argument(
        "--target", help="folder that a job, model or stream writes to"
    )
    run_parser.add_argument(
        "--interval", help='keep a stream running, with a batch every e.g. "1 minute"'
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day that a job closes the book on"
    )
    score_parser = add_command(
        "score", _score, data=BOOK_HELP, model="folder of the saved model"
    )
    score_parser.add_argument(
        "query", choices=SCORERS, help="name of the query that saved it"
    )
    add_command("load", _load, extract=EXTRACT_HELP, target=TARGET_HELP)
    merge_parser = add_command(
        "merge", _merge, extract=EXTRACT_HELP, target="folder of the stored book"
    )
    merge_parser.add_argument(
        "--seed", help="book to start from if the target holds none"
    )
    post_parser = add_command(
        "post",
        _post,
        book=BOOK_HELP,
        feed="folder of the payment events",
        target=TARGET_HELP,
    )
    post_parser.add_argument("--as-of", type=date.fromisoformat, required=True)
    add_command("rejects", _show_rejects, book=BOOK_HELP)
    source_group = add_command(
        "report", _report, target=TARGET_HELP
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--book", help=BOOK_HELP)
    source_group.add_argument("--database", help="catalog database that holds the book")
    add_command(
        "export",
        _export,
        database="catalog database that holds the book",
        target=TARGET_HELP,
    )
    add_command(
        "load-and-report", _load_and_report, extract=EXTRACT_HELP, target=TARGET_HELP
    )
    originate_parser = add_command(
        "originate", _originate, data="folder of the bookings", target=TARGET_HELP
    )
    originate_parser.add_argument("--as-of", type=date.fromisoformat, default=BOOK_DATE)
    add_command(
        "refresh-stats",
        _refresh_stats,
        data="folder of a batch",
        batch="its name",
        target=TARGET_HELP,
    )
    publish_parser = add_command(
        "publish",
        _publish,
        book=BOOK_HELP,
        database="name of the database",
        target=TARGET_HELP,
    )
    publish_parser.add_argument(
        "--replace", action="store_true", help="reset an existing database"
    )
    connection_help = (
        'JSON file with the JDBC "url" and optional "properties" and "connections"'
    )
    add_command("to-database", _to_database, book=BOOK_HELP, connection=connection_help)
    add_command(
        "from-database", _from_database, connection=connection_help, target=TARGET_HELP
    )
    add_command(
        "show",
        _show_table,
        store="folder that a job wrote to",
        table="name of the table",
    )
    add_command("paths", _print_paths, store="folder that a job wrote to")
    add_command("obsolete", _list_obsolete, store="folder that a job wrote to")
    return parser
