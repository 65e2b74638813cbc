"""Run jobs and queries on a shop's order events. Timestamps are ISO 8601 and default to UTC."""

import argparse
import inspect
import json
import logging
import signal
import threading
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import full_run, refresh, upkeep
from orderloom.jobs.incremental import IncrementalRevenue
from orderloom.plans.events import encode_events
from orderloom.plans.quality import MODEL_TESTS, REPORT_TESTS, Declaration
from orderloom.queries import Query, all_queries
from orderloom.session import build_session
from orderloom.sources.database import Database, DatabaseTable
from orderloom.sources.dataset import with_utc_times
from orderloom.sources.raw_store import RawStore, scan_raw
from orderloom.sources.scratch import own_scratch
from orderloom.sources.screened_table import ScreenedTable
from orderloom.sources.topic import Topic, open_topic
from orderloom.sources.warehouse import Namespace
from orderloom.streaming import alerts, dashboards, order_state, routing, sessions
from orderloom.streaming.ingest import OrderIngest, RawTarget
from orderloom.streaming.job import TRIGGER_INTERVAL, StreamJob
from orderloom.streaming.metrics import MeteredIngest

# Maps each streaming job name to its class and the tables it requires in addition to the topic.
STREAMING_JOBS: dict[str, tuple[Callable[..., StreamJob], Sequence[str]]] = {
    "dedup-within-watermark": (sessions.WatermarkDedup, ()),
    "drop-resent-events": (routing.DistinctEvents, ()),
    "validate-and-quarantine": (routing.ValidateAndQuarantine, ()),
    "order-state": (order_state.OrderState, ("raw",)),
    "daily-revenue": (dashboards.DailyRevenue, ()),
    "revenue-windows": (dashboards.RevenueWindows, ()),
    "arrival-rate": (dashboards.ArrivalRate, ()),
    "trending-products": (dashboards.TrendingProducts, ()),
    "active-customers": (dashboards.ActiveCustomers, ()),
    "customer-sessions": (sessions.CustomerSessions, ()),
    "unconfirmed-orders": (alerts.UnconfirmedOrders, ()),
    "high-value-alerts": (alerts.HighValueAlerts, ("raw", "profiles")),
}

_MAX_SHOW_ROWS = 50

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a data test failed."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is list_queries:
        return list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = build_session()
    with own_scratch(spark):
        return arguments.command(spark, arguments) or 0


def list_queries() -> int:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {_get_docstring_summary(query_fn)}")
    return 0


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a built-in query on a data directory and write its result or show the first rows."""
    query_fn = all_queries()[arguments.name]
    result_df = query_fn(
        spark, arguments.data, **_parse_query_params(query_fn, arguments.set)
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        _show(result_df)


def setup(spark: SparkSession, arguments: Arguments) -> None:
    """Create the raw and analytics namespaces and the typed raw table if missing, and optionally load events."""
    raw_namespace, analytics_namespace = (
        _build_namespace(spark, arguments, name)
        for name in (arguments.raw_namespace, arguments.namespace)
    )
    table = upkeep.create_raw_table(raw_namespace, analytics_namespace)
    if arguments.events:
        upkeep.load_events(table, _read(spark, arguments.events))


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Publish a table of events to a topic as keyed JSON messages."""
    open_topic(spark, arguments.topic).publish(
        encode_events(_read(spark, arguments.events))
    )


def ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Stream a topic into the raw table, resuming from the checkpoint."""
    topic = open_topic(spark, arguments.topic)
    target = _build_raw_target(spark, arguments)
    job = (MeteredIngest if arguments.metrics else OrderIngest)(
        spark, arguments.checkpoint, target, arguments.clock
    )
    _run_stream(job, topic, arguments)
    logger.info("wrote %d rows", job.rows_written)


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming dashboard, alert or routing job, then show its output."""
    job_cls, required_tables = STREAMING_JOBS[arguments.job]
    if missing_options := [
        f"--{name}" for name in required_tables if not getattr(arguments, name)
    ]:
        raise SystemExit(f"{arguments.job} needs {' and '.join(missing_options)}")
    readers = {"raw": scan_raw, "profiles": _read}
    job = job_cls(
        spark,
        arguments.checkpoint,
        **{
            name: readers[name](spark, getattr(arguments, name))
            for name in required_tables
        },
    )
    _run_stream(job, open_topic(spark, arguments.topic), arguments)
    _show(job.result())


def refresh_marts(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild and overwrite the marts, and publish them to a database if one is given."""
    target = _build_namespace(spark, arguments)
    refresh.refresh_marts(scan_raw(spark, arguments.raw), target, arguments.marts)
    if arguments.database:
        refresh.publish_marts(target, Database.from_settings(spark, arguments.database))


def check(spark: SparkSession, arguments: Arguments) -> int:
    """Run the data tests on the staging view and the stored marts. Exit with code 1 if any test fails."""
    declaration = _load_test_declaration(arguments, MODEL_TESTS)
    return _report_outcome(
        refresh.run_data_tests(
            scan_raw(spark, arguments.raw),
            _build_namespace(spark, arguments),
            declaration,
        )
    )


def check_reports(spark: SparkSession, arguments: Arguments) -> int:
    """Run the data tests on the ingestion-date reports. Exit with code 1 if any test fails."""
    return _report_outcome(
        refresh.run_report_tests(
            scan_raw(spark, arguments.raw),
            _load_test_declaration(arguments, REPORT_TESTS),
        )
    )


def monitor(spark: SparkSession, arguments: Arguments) -> None:
    """Show raw counts, freshness, statuses, top cities, mart sizes and revenue."""
    _show(
        refresh.take_snapshot(
            scan_raw(spark, arguments.raw),
            _build_namespace(spark, arguments),
            arguments.as_of,
        )
    )


def run(spark: SparkSession, arguments: Arguments) -> int:
    """Ingest new messages, rebuild and test the marts, and report revenue. Exit with code 1 if any test fails."""
    target = _build_namespace(spark, arguments)
    seed_df = scan_raw(spark, arguments.existing) if arguments.existing else None
    topic = open_topic(spark, arguments.topic)
    outcome = full_run.run_full_pipeline(
        topic, arguments.folder, target, seed_df, arguments.clock, arguments.limit
    )
    exit_code = _report_outcome(outcome)
    _show(refresh.control_totals(target))
    return exit_code


def update_revenue(spark: SparkSession, arguments: Arguments) -> None:
    """Merge newly ingested rows into a stored revenue mart."""
    is_path = "/" in arguments.raw and not arguments.raw.startswith("jdbc:")
    store = RawStore(spark, arguments.raw)
    raw_source = (
        store if is_path and not store.is_empty() else scan_raw(spark, arguments.raw)
    )
    IncrementalRevenue(spark, arguments.mart).apply(raw_source, arguments.until)


def land(spark: SparkSession, arguments: Arguments) -> None:
    """Copy raw rows into event-date partitions, with one batch per ingestion month."""
    upkeep.land_by_month(
        scan_raw(spark, arguments.raw), RawStore(spark, arguments.store)
    )


def replay(spark: SparkSession, arguments: Arguments) -> None:
    """Replay a topic from its earliest message and insert the events missing from the raw table."""
    messages_df = open_topic(spark, arguments.topic).read()
    store = RawStore(spark, arguments.store)
    logger.info(
        "inserted %d events",
        upkeep.replay_missing_events(messages_df, store, arguments.clock).count(),
    )


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Write a new raw table without the duplicates caused by resent messages and replayed batches."""
    upkeep.compact(scan_raw(spark, arguments.raw), arguments.output)


def _parse_query_params(query_fn: Query, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into query parameters, converting each to its annotated type."""
    param_types = {
        param.name: param.annotation
        for param in list(inspect.signature(query_fn).parameters.values())[2:]
    }
    parameters = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in param_types:
            raise SystemExit(
                f"{query_fn.__name__} takes {', '.join(param_types) or 'no parameters'}, not {name}"
            )
        try:
            parameters[name] = _convert_value(raw_value, param_types[name])
        except ValueError as error:
            raise SystemExit(f"{name}: {error}") from error
    return parameters


def _convert_value(raw_value: str, target_type: Any) -> Any:
    if get_origin(target_type) is UnionType:
        return _convert_value(raw_value, get_args(target_type)[0])
    if get_origin(target_type) is Sequence:
        return [
            _convert_value(item, *get_args(target_type))
            for item in raw_value.split(",")
        ]
    return {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        int: int,
        float: float,
    }.get(target_type, str)(raw_value)


def _run_stream(job: StreamJob, topic: Topic, arguments: Arguments) -> None:
    """Drain the topic, or run until SIGINT or SIGTERM and stop once the in-flight write completes."""
    if arguments.drain:
        job.drain(topic, arguments.limit)
        return
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    running_job = job.start(topic, arguments.limit, timedelta(seconds=arguments.every))
    while not running_job.wait(timeout=1):
        if stop_requested.is_set():
            running_job.stop()


def _build_raw_target(spark: SparkSession, arguments: Arguments) -> RawTarget:
    if not arguments.target.startswith("jdbc:"):
        return RawStore(spark, arguments.target)
    table = DatabaseTable.from_settings(spark, arguments.target)
    return (
        ScreenedTable(table, f"{arguments.checkpoint}/refused")
        if table.limit_text
        else table
    )


def _load_test_declaration(arguments: Arguments, default: Declaration) -> Declaration:
    return (
        json.loads(arguments.tests.read_text(encoding="utf-8"))
        if arguments.tests
        else default
    )


def _build_namespace(
    spark: SparkSession, arguments: Arguments, name: str | None = None
) -> Namespace:
    name = name or arguments.namespace
    return Namespace(
        spark, name, f"{arguments.warehouse}/{name}" if arguments.warehouse else None
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return with_utc_times(spark.read.parquet(path))


def _report_outcome(outcome: refresh.QualityOutcome) -> int:
    _show(outcome.report)
    return 0 if outcome.passed else 1


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_SHOW_ROWS, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


# argparse settings for each option, keyed by the name used in _COMMANDS.
_OPTIONS = {
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of the names that 'list' prints",
    },
    "job": {"choices": STREAMING_JOBS},
    "--data": {"help": "a folder that holds the tables as <name>.parquet"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter; lists take commas",
    },
    "--output": {"help": "a new folder for the result"},
    "--events": {"help": "a Parquet table of the twelve event fields"},
    "--topic": {"help": "kafka://host:port/topic, or a folder of messages"},
    "--target": {"help": "the raw table to fill: a folder or a jdbc: address"},
    "--raw": {"help": "the raw table: a path, a catalog table or a jdbc: address"},
    "--existing": {"help": "raw rows to start the table with on the first run"},
    "--profiles": {"help": "a Parquet table of customer profiles"},
    "--store": {"help": "the folder of a raw table that is stored by date"},
    "--mart": {"help": "the folder of the incrementally built mart"},
    "--folder": {"help": "a shared folder for the raw table and the checkpoint"},
    "--checkpoint": {
        "help": "a shared folder for the job's progress and its own tables"
    },
    "--namespace": {
        "default": "analytics",
        "help": "the namespace of the marts (default: %(default)s)",
    },
    "--raw-namespace": {
        "default": "raw",
        "help": "the namespace of the typed raw table (default: %(default)s)",
    },
    "--warehouse": {
        "help": "a folder to keep namespaces in, so that runs find them without a metastore"
    },
    "--marts": {
        "nargs": "+",
        "choices": refresh.MARTS,
        "default": refresh.CORE_MARTS,
        "metavar": "MART",
    },
    "--database": {"help": "a jdbc: address to copy the marts to"},
    "--tests": {
        "type": Path,
        "help": "a JSON file of model, column and checks in place of the standard tests",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp on new rows (default: now)",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to report on (default: now)",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "take the rows ingested before this time (default: all)",
    },
    "--limit": {
        "type": int,
        "help": "the most messages, or files of a folder, per trigger (default: 1000)",
    },
    "--every": {
        "type": float,
        "default": TRIGGER_INTERVAL.total_seconds(),
        "help": "seconds between triggers",
    },
    "--drain": {
        "action": "store_true",
        "help": "work through the messages there are, then stop",
    },
    "--metrics": {
        "action": "store_true",
        "help": "record each batch's counts, duration and lag",
    },
}

_TRIGGER_OPTIONS = ["--limit", "--every", "--drain"]
_MART_OPTIONS = ["--namespace", "--warehouse"]

# Maps each command name to its handler, required options and remaining arguments.
_COMMANDS = {
    "list": (list_queries, [], []),
    "query": (query, ["--data"], ["name", "--set", "--output"]),
    "setup": (setup, [], ["--events", "--raw-namespace", *_MART_OPTIONS]),
    "publish": (publish, ["--events", "--topic"], []),
    "ingest": (
        ingest,
        ["--topic", "--target", "--checkpoint"],
        ["--clock", "--metrics", *_TRIGGER_OPTIONS],
    ),
    "stream": (
        stream,
        ["--topic", "--checkpoint"],
        ["job", "--raw", "--profiles", *_TRIGGER_OPTIONS],
    ),
    "refresh": (refresh_marts, ["--raw"], ["--marts", "--database", *_MART_OPTIONS]),
    "check": (check, ["--raw"], ["--tests", *_MART_OPTIONS]),
    "check-reports": (check_reports, ["--raw"], ["--tests"]),
    "monitor": (monitor, ["--raw"], ["--as-of", *_MART_OPTIONS]),
    "run": (
        run,
        ["--topic", "--folder"],
        ["--existing", "--clock", "--limit", *_MART_OPTIONS],
    ),
    "update-revenue": (update_revenue, ["--raw", "--mart"], ["--until"]),
    "land": (land, ["--raw", "--store"], []),
    "replay": (replay, ["--topic", "--store"], ["--clock"]),
    "compact": (compact, ["--raw", "--output"], []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(command=handler)
        for option in required:
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
