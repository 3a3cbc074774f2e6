"""Run one of the library's jobs, or any query by name.

Credentials are never passed as arguments. They come from the Spark settings spark.cellmeter.jdbc.* and
spark.cellmeter.kafka.*, which spark-submit can read from a properties file.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter import metrics, schemas
from cellmeter.functions.time import parse_instant
from cellmeter.plans import archiving, hourly, provisioning
from cellmeter.plans.audiences import update_audiences
from cellmeter.plans.backfill import backfill
from cellmeter.plans.both_layers import archive_and_publish
from cellmeter.plans.over_quota import export_over_quota
from cellmeter.plans.plain_tables import append_missing_totals
from cellmeter.plans.restatement import merge_messages
from cellmeter.queries.catalog import get_all_queries
from cellmeter.session import build_session, get_settings_by_prefix
from cellmeter.sources.archive import read_archive, read_hour
from cellmeter.sources.topic import (
    KAFKA_SETTINGS_PREFIX,
    FileTopic,
    KafkaTopic,
    Topic,
    stream_files,
)
from cellmeter.stores.base import Store
from cellmeter.stores.jdbc import JDBC_SETTINGS_PREFIX, JdbcStore
from cellmeter.stores.parquet import ParquetStore
from cellmeter.stores.tables import ANTENNAS, USERS
from cellmeter.streaming import alerts, antennas, speed_layer
from cellmeter.streaming.deduplication import start_deduplication
from cellmeter.streaming.enrichment import start_enrichment
from cellmeter.streaming.pairing import PairedTopic
from cellmeter.streaming.quarantine import (
    read_quarantine,
    count_rejects_per_reason,
    start_quarantine,
)
from cellmeter.streaming.runner import StreamGroup
from cellmeter.streaming.sessions import start_sessions

log = logging.getLogger(__name__)


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def instant(text: str) -> datetime:
    try:
        return parse_instant(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}
_KEY_VALUE_KWARGS = {
    "type": assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
OPTIONS = {
    "--store": {
        "required": True,
        "help": "where the tables are kept: a jdbc: URL or a folder",
    },
    "--table": {**_KEY_VALUE_KWARGS, "help": "use another name for a declared table"},
    "--topic": {
        "required": True,
        "help": "a Kafka topic, or without --brokers a Parquet folder of its records",
    },
    "--brokers": {"help": "Kafka bootstrap servers"},
    "--topic-option": {
        **_KEY_VALUE_KWARGS,
        "help": "an option of the stream source, such as maxOffsetsPerTrigger",
    },
    "--checkpoints": {
        "required": True,
        "help": "folder in which the streams keep their progress",
    },
    "--interval": {
        "help": "time between micro-batches, such as '10 seconds'; without it, catch up and stop"
    },
    "--max-lead-seconds": {
        "type": int,
        "help": "set aside messages dated more than this after their arrival",
    },
    "--user-check-seconds": {
        "type": int,
        "default": 0,
        "help": "look for changed users at most this often",
    },
    "--keep-late": {
        "action": "store_true",
        "help": "keep what misses the one-minute windows in late_messages",
    },
    "--console": {
        "action": "store_true",
        "help": "also show each metric's closed windows",
    },
    "--archive": {"required": True, "help": "root of the year/month/day/hour archive"},
    "--before": {
        "required": True,
        "type": instant,
        "help": "an instant in the first hour that stays",
    },
    "--history": {"required": True, "help": "root of the compact historical archive"},
    "--progress": {
        "required": True,
        "help": "folder in which finished steps are recorded",
    },
    "--root": {
        "required": True,
        "help": "folder for the archive and the progress of both layers",
    },
    "--target": {"required": True, "help": "folder to write to"},
    "--run-hour": {
        "required": True,
        "type": instant,
        "help": "any ISO-8601 instant in the hour, with offset",
    },
    "--hour": {"type": instant, "help": "only the hour that contains this instant"},
    "--start": {"type": instant, "help": "first instant to rebuild"},
    "--end": {"type": instant, "help": "instant at which to stop"},
    "--speed-tables": {
        "action": "store_true",
        "help": "rebuild the speed layer's tables, not the hourly ones",
    },
    "--users": {"required": True, "help": "files with the rows of the user table"},
    "--feed": {"required": True, "help": "files with requests to add or change users"},
    "--records": {"required": True, "help": "files with topic records"},
    "--reports": {
        "required": True,
        "help": "Parquet folder to which antenna reports are added",
    },
    "--antennas": {"required": True, "help": "files with the equipment list"},
    "--format": {
        "choices": list(READ_OPTIONS),
        "default": "parquet",
        "help": "of those files (default: %(default)s)",
    },
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "a query that the list command shows",
    },
    "--data": {"required": True, "help": "folder with the input tables"},
    "--set": {
        **_KEY_VALUE_KWARGS,
        "help": "a parameter of the query; separate the items of a list with commas",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
}
STORE_OPTIONS = ("--store", "--table")
TOPIC_OPTIONS = ("--topic", "--brokers", "--topic-option")
STREAM_OPTIONS = ("--checkpoints", "--interval")
ENRICHED_STREAM_OPTIONS = (
    *STORE_OPTIONS,
    *TOPIC_OPTIONS,
    *STREAM_OPTIONS,
    "--max-lead-seconds",
    "--user-check-seconds",
)


class JobContext:
    """A command's dependencies, built lazily from its parsed arguments."""

    def __init__(self, args: argparse.Namespace, spark: SparkSession | None = None):
        self.args = args
        self._given_session = spark

    @cached_property
    def spark(self) -> SparkSession:
        return self._given_session or build_session(f"cellmeter-{self.args.command}")

    @cached_property
    def store(self) -> Store:
        location = self.args.store
        table_names = dict(self.args.table)
        if location.startswith("jdbc:"):
            return JdbcStore(
                self.spark,
                location,
                get_settings_by_prefix(self.spark, JDBC_SETTINGS_PREFIX),
                table_names,
            )
        return ParquetStore(self.spark, location, table_names)

    @cached_property
    def topic(self) -> Topic:
        options = dict(self.args.topic_option)
        if self.args.brokers is None:
            return FileTopic(self.spark, self.args.topic, options)
        client_options = {
            f"kafka.{name}": value
            for name, value in get_settings_by_prefix(
                self.spark, KAFKA_SETTINGS_PREFIX
            ).items()
        }
        return KafkaTopic(
            self.spark, self.args.brokers, self.args.topic, client_options | options
        )

    def users(self) -> DataFrame:
        return self.store.read(USERS)

    def paired(self) -> PairedTopic:
        return PairedTopic(
            self.topic,
            self.store,
            self.args.max_lead_seconds,
            self.args.user_check_seconds,
        )

    def streams(self) -> StreamGroup:
        return StreamGroup(self.spark, self.args.checkpoints, self.args.interval)

    def report_stream(self) -> DataFrame:
        return stream_files(self.spark, self.args.reports, schemas.ANTENNA_REPORT)

    def read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(
            path, self.args.format, schema, **READ_OPTIONS[self.args.format]
        )

    def query_result(self) -> DataFrame:
        query = get_all_queries()[self.args.name]
        defaults = query.__kwdefaults__ or {}
        if unknown := dict(self.args.set).keys() - defaults.keys():
            raise SystemExit(
                f"{self.args.name} has no parameter {sorted(unknown)}; it has {sorted(defaults)}"
            )
        params = {
            name: text.split(",") if isinstance(defaults[name], tuple) else text
            for name, text in self.args.set
        }
        return query(self.spark, self.args.data, **params)


type Command = Callable[[JobContext], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``OPTIONS``, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("provision", *STORE_OPTIONS, "--feed", "--format")
def _provision(job: JobContext) -> None:
    """Create any missing user and result tables, then apply a feed of user changes."""
    provisioning.provision(job.store, job.read(job.args.feed, schemas.USER_REQUEST))


@command("import-users", *STORE_OPTIONS, "--users", "--format")
def _import_users(job: JobContext) -> None:
    """Overwrite the user table with an exact copy of the input rows."""
    provisioning.import_users(job.store, job.read(job.args.users, schemas.USER))


@command("import-antennas", *STORE_OPTIONS, "--antennas", "--format")
def _import_antennas(job: JobContext) -> None:
    """Overwrite the antenna table with an exact copy of the input rows."""
    provisioning.import_antennas(
        job.store, job.read(job.args.antennas, schemas.ANTENNA)
    )


@command(
    "speed-layer", *ENRICHED_STREAM_OPTIONS, "--archive", "--console", "--keep-late"
)
def _speed_layer(job: JobContext) -> None:
    """Archive the topic in hourly partitions and publish the four real-time metrics."""
    args = job.args
    with job.streams() as streams:
        speed_layer.start_speed_layer(
            streams, job.paired(), job.store, args.archive, args.console, args.keep_late
        )
    log.info("partial totals dropped as too late: %d", streams.dropped_as_late())


@command("usage-hour", *STORE_OPTIONS, "--run-hour", "--archive", "--history")
def _usage_hour(job: JobContext) -> None:
    """Publish the four hourly metrics for one archived hour and copy its partition to the historical archive."""
    hourly.run_usage_hour(
        job.spark,
        job.args.run_hour,
        job.args.archive,
        job.args.history,
        job.users(),
        job.store,
    )


@command("status-hour", *STORE_OPTIONS, "--run-hour", "--archive", "--history")
def _status_hour(job: JobContext) -> None:
    """Publish antenna status for one hour of archived reports and copy its partition to the historical archive."""
    antennas_df = job.store.read(ANTENNAS)
    hourly.run_status_hour(
        job.spark,
        job.args.run_hour,
        job.args.archive,
        job.args.history,
        antennas_df,
        job.store,
    )


@command(
    "backfill",
    *STORE_OPTIONS,
    "--archive",
    "--progress",
    "--start",
    "--end",
    "--speed-tables",
)
def _backfill(job: JobContext) -> None:
    """Rebuild the metric tables from the archive, resuming an unfinished run."""
    args = job.args
    usage_df = read_archive(job.spark, job.args.archive)
    target_metrics = (
        metrics.SPEED_METRICS if args.speed_tables else metrics.HOURLY_METRICS
    )
    backfill(
        usage_df,
        job.users(),
        job.store,
        args.progress,
        metrics=target_metrics,
        start=args.start,
        end=args.end,
    )


@command("both-layers", *STORE_OPTIONS, *TOPIC_OPTIONS, "--root")
def _both_layers(job: JobContext) -> None:
    """Archive new topic messages and restate the affected hours in the hourly tables."""
    archive_and_publish(job.topic, job.users(), job.store, job.args.root)


@command("restate", *STORE_OPTIONS, "--records", "--format")
def _restate(job: JobContext) -> None:
    """Merge records missing from the archive into the published hourly tables."""
    merge_messages(
        job.read(job.args.records, schemas.TOPIC_RECORD), job.users(), job.store
    )


@command("append-totals", *STORE_OPTIONS, "--archive", "--start")
def _append_totals(job: JobContext) -> None:
    """Append missing hourly totals per app, antenna and email to existing tables, leaving current rows unchanged."""
    append_missing_totals(
        read_archive(job.spark, job.args.archive),
        job.users(),
        job.store,
        start=job.args.start,
    )


@command("over-quota", *STORE_OPTIONS, "--archive")
def _over_quota(job: JobContext) -> None:
    """Append the archive's hourly quota breaches to the over_quota table."""
    export_over_quota(read_archive(job.spark, job.args.archive), job.store)


@command("audiences", *STORE_OPTIONS, "--run-hour", "--archive")
def _audiences(job: JobContext) -> None:
    """Merge one archived hour into each app's daily device sketch."""
    update_audiences(
        read_hour(job.spark, job.args.archive, job.args.run_hour), job.store
    )


@command("copy-history", "--archive", "--history", "--hour")
def _copy_history(job: JobContext) -> None:
    """Copy the archive, or one hourly partition, to the compacted historical archive."""
    archiving.copy_to_history(
        job.spark, job.args.archive, job.args.history, job.args.hour
    )


@command("expire", "--archive", "--history", "--before")
def _expire(job: JobContext) -> None:
    """Move expired partitions to the historical archive, where hourly runs and backfills can still read them."""
    archiving.expire_partitions(
        job.spark, job.args.archive, job.args.history, job.args.before
    )


@command("repair-archive", "--archive", "--target")
def _repair_archive(job: JobContext) -> None:
    """Write a new, deduplicated archive with each message in its correct hourly partition."""
    archiving.repair_archive(job.spark, job.args.archive, job.args.target)


@command("quota-alerts", *ENRICHED_STREAM_OPTIONS)
def _quota_alerts(job: JobContext) -> None:
    """Maintain a table of over-quota accounts, including the current hour."""
    with job.streams() as streams:
        alerts.start_quota_alerts(streams, job.paired(), job.store)


@command("clone-alerts", *ENRICHED_STREAM_OPTIONS)
def _clone_alerts(job: JobContext) -> None:
    """Publish alerts for suspected cloned devices, seen on too many antennas in a one-minute window."""
    with job.streams() as streams:
        alerts.start_clone_alerts(streams, job.paired(), job.store)


@command("antenna-load", *ENRICHED_STREAM_OPTIONS)
def _antenna_load(job: JobContext) -> None:
    """Publish each antenna's load over a 15-minute window that slides every five minutes."""
    with job.streams() as streams:
        speed_layer.start_antenna_load(streams, job.paired(), job.store)


@command(
    "sessions", *STORE_OPTIONS, *TOPIC_OPTIONS, *STREAM_OPTIONS, "--max-lead-seconds"
)
def _sessions(job: JobContext) -> None:
    """Publish a usage record for each data session after its inactivity timeout."""
    with job.streams() as streams:
        start_sessions(
            streams, job.topic, job.store, max_lead_seconds=job.args.max_lead_seconds
        )


@command("deduplicate", *STORE_OPTIONS, *TOPIC_OPTIONS, *STREAM_OPTIONS)
def _deduplicate(job: JobContext) -> None:
    """Deduplicate messages and append them to the clean_usage table."""
    with job.streams() as streams:
        start_deduplication(streams, job.topic, job.store)


@command("quarantine", *TOPIC_OPTIONS, *STREAM_OPTIONS, "--archive", "--target")
def _quarantine(job: JobContext) -> None:
    """Archive valid messages and write invalid records to the target with a rejection reason."""
    with job.streams() as streams:
        start_quarantine(streams, job.topic, job.args.archive, job.args.target)
    log.info(
        "records rejected per reason: %s",
        count_rejects_per_reason(read_quarantine(job.spark, job.args.target)),
    )


@command("enrich", *STORE_OPTIONS, *TOPIC_OPTIONS, *STREAM_OPTIONS, "--target")
def _enrich(job: JobContext) -> None:
    """Write every message enriched with user details, picking up new users while running."""
    with job.streams() as streams:
        start_enrichment(streams, job.topic, job.users, job.args.target)


@command("antenna-state", *STORE_OPTIONS, *STREAM_OPTIONS, "--reports")
def _antenna_state(job: JobContext) -> None:
    """Maintain a table of every antenna's latest state."""
    with job.streams() as streams:
        antennas.start_current_state(streams, job.report_stream(), job.store)


@command(
    "usage-before-errors", *STORE_OPTIONS, *TOPIC_OPTIONS, *STREAM_OPTIONS, "--reports"
)
def _usage_before_errors(job: JobContext) -> None:
    """Maintain a table of each antenna's messages in the 20 minutes leading up to an error."""
    with job.streams() as streams:
        antennas.start_usage_before_errors(
            streams, job.topic, job.report_stream(), job.store
        )


@command("list")
def _list(_: JobContext) -> None:
    """List all queries with a one-line description."""
    for name, query in sorted(get_all_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


@command("query", "name", "--data", "--set", "--output")
def _query(job: JobContext) -> None:
    """Run a query over a folder of input tables."""
    result_df = job.query_result()
    if job.args.output:
        result_df.write.parquet(job.args.output)
    else:
        result_df.show(truncate=False)


@command("publish", "name", "--data", "--set", *STORE_OPTIONS)
def _publish(job: JobContext) -> None:
    """Run a query and publish its result as the report_NAME table for dashboards."""
    provisioning.publish_report(job.store, job.args.name, job.query_result())


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellmeter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cellmeter").setLevel(logging.INFO)
    args.run(JobContext(args, spark))
