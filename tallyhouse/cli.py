"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.catalog import discover_queries
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.jobs import JobResult, users
from tallyhouse.jobs.event_counts import run_event_counts
from tallyhouse.jobs.inverted_index import run_inverted_index
from tallyhouse.jobs.log_conversion import run_log_conversion
from tallyhouse.jobs.sales_totals import run_sales_totals
from tallyhouse.jobs.word_count import run_normalized_word_count, run_word_count
from tallyhouse.operators.delimited import Dialect
from tallyhouse.plans.logs.events import LOG_CLEARED
from tallyhouse.plans.logs.retention import roll_up_expired_events
from tallyhouse.plans.sales.parsing import DOUBLE
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import DEFAULT_CONNECTIONS, Database
from tallyhouse.sources.tables import SCHEMAS, read_table
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.store import Store
from tallyhouse.streaming import events, runner, sales, text

Command = Callable[[SparkSession, Namespace], JobResult | None]

# Streaming job name -> (job function, source table, lookup tables).
_STREAMING_JOBS = {
    "word-counts": (text.keep_word_counts, "text_lines", []),
    "index": (text.keep_index, "text_revisions", ["stop_list"]),
    "search-alerts": (
        text.raise_search_alerts,
        "text_revisions",
        ["stop_list", "saved_searches"],
    ),
    "sales-totals": (sales.keep_sales_totals, "shop_feed_lines", []),
    "window-counts": (events.keep_window_counts, "forwarded_events", []),
    "host-activity": (events.keep_host_activity, "forwarded_events", []),
    "late-events": (events.route_late_events, "forwarded_events", []),
    "logon-pairs": (events.pair_logons, "forwarded_events", []),
}

# Argument definitions shared by multiple subcommands.
_ARGUMENTS = {
    "inputs": {"nargs": "+", "help": "files, folders or globs, as paths or URIs"},
    "output": {"help": "the folder to write, which must not exist"},
    "schema": {"help": "the Avro schema file to read against"},
    "url": {"help": "the JDBC URL of the database"},
    "query": {
        "help": "the query to read; imports by year need id, username and regdate"
    },
    "split_by": {"help": "the integer column in whose ranges the query is read"},
    "root": {"help": "the folder that holds the year folders"},
    "--properties": {
        "type": Path,
        "help": "a local file of key=value lines, such as the password",
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "the most open at once",
    },
    "--separator": {"default": ",", "help": "the text between fields"},
    "--record-end": {"default": "\n", "help": "the text after each record"},
    "--enclosing": {
        "default": "",
        "help": "the character around fields that hold separators",
    },
    "--escape": {
        "default": "",
        "help": "the character before itself and the enclosing one",
    },
    "--enclose-all": {"action": "store_true", "help": "enclose every field"},
}
_CONNECTION_ARGS = ("--properties", "--connections")
_DIALECT_ARGS = (
    "--separator",
    "--record-end",
    "--enclosing",
    "--escape",
    "--enclose-all",
)


def _database_from_args(args: Namespace) -> Database:
    lines = (
        args.properties.read_text(encoding="utf-8").splitlines()
        if args.properties
        else []
    )
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return Database(
        args.url, {key.strip(): value for key, value in pairs}, args.connections
    )


def _dialect_from_args(args: Namespace) -> Dialect:
    return Dialect(
        args.separator, args.record_end, args.enclosing, args.escape, args.enclose_all
    )


def _get_job_options(job: Callable, **options: str | None) -> dict[str, str]:
    """Return the options that are set, raising ValueError if `job` does not accept one of them."""
    provided = {name: value for name, value in options.items() if value is not None}
    if unknown := provided.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"--{min(unknown).replace('_', '-')} does not apply to this job"
        )
    return provided


def _run_sales_totals(spark: SparkSession, args: Namespace) -> JobResult:
    """Total the sales per shop and category, and count the rejected lines."""
    return run_sales_totals(
        spark, args.inputs, args.output, MONEY_TYPE if args.exact else DOUBLE
    )


def _run_word_count(spark: SparkSession, args: Namespace) -> JobResult:
    """Count the words in text files."""
    if args.words == "as-written":
        return run_word_count(spark, args.inputs, args.output)
    return run_normalized_word_count(
        spark, args.inputs, args.output, args.words == "alnum"
    )


def _run_inverted_index(spark: SparkSession, args: Namespace) -> JobResult:
    """Build an inverted index from text files."""
    return run_inverted_index(
        spark, args.inputs, args.output, args.stop_list, args.max_postings
    )


def _run_event_counts(spark: SparkSession, args: Namespace) -> JobResult:
    """Count XML log records grouped by an element's value."""
    return run_event_counts(
        spark,
        args.inputs,
        args.output,
        args.start_tag,
        args.end_tag,
        args.element,
        args.strict,
    )


def _convert_logs(spark: SparkSession, args: Namespace) -> JobResult:
    """Convert XML log files to JSON Lines and quarantine malformed records."""
    return run_log_conversion(spark, args.inputs, args.output)


def _import_query(spark: SparkSession, args: Namespace) -> None:
    """Import the result of a SQL query into a single Avro directory."""
    users.import_query(
        spark, _database_from_args(args), args.query, args.split_by, args.folder
    )


def _write_delimited_users(spark: SparkSession, args: Namespace) -> None:
    """Convert user records from Parquet to delimited text."""
    users.write_delimited_users(
        spark.read.parquet(*args.inputs), args.output, _dialect_from_args(args)
    )


def _read_delimited_users(spark: SparkSession, args: Namespace) -> None:
    """Convert user records from delimited text to Parquet."""
    users_df = users.read_delimited_users(spark, args.inputs, _dialect_from_args(args))
    users_df.drop("record_text").write.parquet(args.output)


def _import_users(spark: SparkSession, args: Namespace) -> None:
    """Import users for the given years from a database into Avro partitions."""
    users.import_users(
        spark,
        _database_from_args(args),
        args.query,
        args.split_by,
        args.root,
        args.years,
    )


def _list_users(spark: SparkSession, args: Namespace) -> JobResult:
    """Write a sorted list of the users in Avro year partitions."""
    return users.list_users(spark, args.inputs, args.output, args.schema)


def _backfill_users(spark: SparkSession, args: Namespace) -> JobResult:
    """Backfill missing year partitions, then list all users."""
    return users.backfill_and_list_users(
        spark,
        _database_from_args(args),
        args.query,
        args.split_by,
        args.root,
        args.output,
        args.schema,
    )


def _export_users(spark: SparkSession, args: Namespace) -> None:
    """Append users from Avro directories to a database table."""
    users.export_users(
        spark, args.inputs, args.schema, _database_from_args(args), args.table
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query against a directory of input tables, and write or show its result."""
    query = discover_queries()[args.name]
    result_df = query(spark, args.data_dir, **_get_job_options(query, root=args.root))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update stored tables from Parquet files arriving in a directory."""
    job, source_table, lookup_names = _STREAMING_JOBS[args.name]
    if lookup_names and not args.data_dir:
        raise ValueError(
            f"{args.name} needs --data-dir for {' and '.join(lookup_names)}"
        )
    lookup_dfs = (read_table(spark, args.data_dir, name) for name in lookup_names)
    stream_df = runner.read_parquet_stream(
        spark, args.inbox, SCHEMAS[source_table], args.max_batch_bytes
    )
    options = _get_job_options(job, max_delay=args.max_delay)
    writer = job(stream_df, Store(spark, args.store), *lookup_dfs, **options)
    if args.every:
        runner.start(
            spark, writer.trigger(processingTime=args.every)
        ).awaitTermination()
    else:
        runner.run_available_now(spark, writer)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the store directories that are no longer needed."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def _apply_event_retention(spark: SparkSession, args: Namespace) -> None:
    """Roll up expired events into daily counts, and list the directories that can be deleted."""
    roll_up_expired_events(Store(spark, args.store), args.cutoff, args.keep)
    _list_unused_folders(spark, args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Run a Tallyhouse job on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *shared_args: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in shared_args:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        return subparser.add_argument

    add_arg = add_command("sales-totals", _run_sales_totals, "inputs", "output")
    add_arg("--exact", action="store_true", help="add exact cents instead of doubles")

    add_arg = add_command("word-count", _run_word_count, "inputs", "output")
    add_arg("--words", choices=["as-written", "alnum", "alpha"], default="as-written")

    add_arg = add_command("inverted-index", _run_inverted_index, "inputs", "output")
    add_arg("--stop-list", help="a file of words to skip, one per line")
    add_arg(
        "--max-postings",
        type=int,
        help="continue a word on a new line after this many files",
    )

    add_arg = add_command("event-counts", _run_event_counts, "inputs", "output")
    add_arg("start_tag", help="the text that opens a record, such as '<Event>'")
    add_arg("end_tag", help="the text that closes a record, such as '</Event>'")
    add_arg("element", help="the element to count by, such as EventID")
    add_arg(
        "--strict", action="store_true", help="fail on a record without the element"
    )

    add_command("convert-logs", _convert_logs, "inputs", "output")

    add_arg = add_command(
        "import-query", _import_query, "url", "query", "split_by", *_CONNECTION_ARGS
    )
    add_arg("folder", help="the folder to replace, such as users/regyear=2011")

    add_command(
        "write-delimited-users",
        _write_delimited_users,
        "inputs",
        "output",
        *_DIALECT_ARGS,
    )
    add_command(
        "read-delimited-users",
        _read_delimited_users,
        "inputs",
        "output",
        *_DIALECT_ARGS,
    )

    import_args = ("url", "query", "split_by", "root", *_CONNECTION_ARGS)
    add_arg = add_command("import-users", _import_users, *import_args)
    add_arg("--years", type=int, nargs="+", required=True)

    add_command("list-users", _list_users, "inputs", "output", "schema")
    add_command("backfill-users", _backfill_users, *import_args, "output", "schema")

    add_arg = add_command(
        "export-users", _export_users, "inputs", "schema", "url", *_CONNECTION_ARGS
    )
    add_arg("table", help="the table to append to")

    add_arg = add_command("query", _run_query)
    add_arg(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    add_arg("data_dir", help="the folder of the input tables")
    add_arg("--output", help="write the result to this new folder as Parquet")
    add_arg(
        "--root",
        help="keep the query's stored tables here, so that the next run goes on",
    )

    add_arg = add_command("stream", _run_stream)
    add_arg("name", choices=sorted(_STREAMING_JOBS))
    add_arg("inbox", help="the folder in which new files appear")
    add_arg("store", help="the folder of the job's tables and checkpoint")
    add_arg("--data-dir", help="the folder of the stop list and saved searches")
    add_arg("--every", help="keep running with this interval, such as '1 minute'")
    add_arg(
        "--max-batch-bytes", type=int, help="cut a backlog into batches of this size"
    )
    add_arg(
        "--max-delay",
        help="ignore events later than this, such as '7 days', to bound state",
    )

    add_arg = add_command("age-events", _apply_event_retention)
    add_arg("store", help="the root of the stored events")
    add_arg(
        "cutoff",
        type=date.fromisoformat,
        help="the first day to keep whole, as YYYY-MM-DD",
    )
    add_arg(
        "--keep",
        nargs="*",
        default=[LOG_CLEARED],
        help="the codes to keep whole at any age",
    )

    add_arg = add_command("unused-folders", _list_unused_folders)
    add_arg("store", help="the root of the stored tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        spark = build_session(master=args.master)
        with scratch_scope(spark):
            result = args.run(spark, args)
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    counters = result.counters if result else {}
    for name, count in counters.items():
        print(f"{name}={count}")
    return 0
