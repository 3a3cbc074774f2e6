"""End-to-end tests for the CLI commands."""

import shlex
from functools import partial

import pytest

from cellmeter import cli, metrics
from cellmeter.queries.catalog import get_all_queries
from cellmeter.session import settings
from cellmeter.stores import tables
from cellmeter.stores.parquet import ParquetStore
from tests.support import assert_rows

STORE_ARGS = "--store {work}/tables"
STREAM_ARGS = "--topic {data}/usage_messages.parquet --checkpoints {work}/checkpoints"
ARCHIVE_ARGS = "--archive {data}/stored_usage.parquet"
REPORTS_PATH = "{data}/antenna_reports.parquet"
RUN_HOUR_ARGS = "--run-hour 2021-02-15T15:30+01:00"

# Maps each command to an output directory that must contain rows after it runs.
OUTPUT_PATH_BY_COMMAND = {
    f"provision {STORE_ARGS} --feed {{data}}/user_feed.parquet": "tables/user_metadata/version=2",
    f"status-hour {STORE_ARGS} {RUN_HOUR_ARGS} --archive {REPORTS_PATH} --history {{work}}/history": "tables/antenna_errors_agg",
    f"publish top_emails_per_day --data {{data}} {STORE_ARGS}": "tables/report_top_emails_per_day",
    f"backfill {STORE_ARGS} {ARCHIVE_ARGS} --progress {{work}}/run --speed-tables --end 2021-02-16T00:00Z": "tables/app_sum",
    f"both-layers {STORE_ARGS} --topic {{data}}/usage_messages.parquet --root {{work}}/root": "tables/email_1h_sum",
    f"restate {STORE_ARGS} --records {{data}}/usage_messages.parquet": "tables/antenna_1h_sum",
    f"append-totals {STORE_ARGS} {ARCHIVE_ARGS} --start 2021-02-15T14:00Z": "tables/app_1h_sum",
    f"over-quota {STORE_ARGS} {ARCHIVE_ARGS}": "tables/over_quota",
    f"audiences {STORE_ARGS} {ARCHIVE_ARGS} {RUN_HOUR_ARGS}": "tables/app_audiences",
    f"copy-history {ARCHIVE_ARGS} --history {{work}}/history --hour 2021-02-15T14:00Z": "history",
    f"repair-archive {ARCHIVE_ARGS} --target {{work}}/repaired": "repaired",
    f"quota-alerts {STORE_ARGS} {STREAM_ARGS}": "tables/quota_alerts",
    f"clone-alerts {STORE_ARGS} {STREAM_ARGS} --max-lead-seconds 60": "tables/clone_alerts",
    f"antenna-load {STORE_ARGS} {STREAM_ARGS}": "tables/antenna_load",
    f"sessions {STORE_ARGS} {STREAM_ARGS}": "tables/device_sessions",
    f"deduplicate {STORE_ARGS} {STREAM_ARGS} --topic-option maxFilesPerTrigger=1": "tables/clean_usage",
    f"speed-layer {STORE_ARGS} {STREAM_ARGS} --archive {{work}}/archive --keep-late": "tables/email_sum",
    f"quarantine {STREAM_ARGS} --archive {{work}}/archive --target {{work}}/rejects": "rejects",
    f"enrich {STORE_ARGS} {STREAM_ARGS} --target {{work}}/enriched": "enriched",
    f"antenna-state {STORE_ARGS} --checkpoints {{work}}/checkpoints --reports {REPORTS_PATH}": "tables/antenna_state",
    f"usage-before-errors {STORE_ARGS} {STREAM_ARGS} --reports {REPORTS_PATH}": "tables/usage_before_errors",
}


def run_command(spark, data, work, line):
    cli.main(shlex.split(line.format(data=data, work=work)), spark)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return partial(run_command, spark, awkward_dir, tmp_path)


@pytest.mark.parametrize(
    "line", OUTPUT_PATH_BY_COMMAND, ids=lambda line: line.split()[0]
)
@pytest.mark.side_by_side
def test_command_writes_output(spark, awkward_dir, tmp_path_factory, line):
    work_dir = tmp_path_factory.mktemp(line.split()[0])
    run_command(
        spark,
        awkward_dir,
        work_dir,
        f"import-users {STORE_ARGS} --users {{data}}/user_metadata.parquet",
    )
    run_command(
        spark,
        awkward_dir,
        work_dir,
        f"import-antennas {STORE_ARGS} --antennas {{data}}/antenna_metadata.parquet",
    )
    run_command(spark, awkward_dir, work_dir, line)
    assert not spark.read.parquet(
        str(work_dir / OUTPUT_PATH_BY_COMMAND[line])
    ).isEmpty()


def test_import_users_loads_csv_and_validates_header(spark, run, tmp_path):
    # The users are synthetic test data.
    (tmp_path / "users.csv").write_text(
        'id,name,email,quota\na,"Ruiz, ""Ana""\nJr",ana@example.org,15\nb,,,\n'
    )
    run(f"import-users {STORE_ARGS} --users {{work}}/users.csv --format csv")
    (tmp_path / "swapped.csv").write_text(
        "id,email,name,quota\nc,cleo@example.org,Cleo,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        run(f"import-users {STORE_ARGS} --users {{work}}/swapped.csv --format csv")

    users_df = ParquetStore(spark, str(tmp_path / "tables")).read(tables.USERS)
    assert_rows(
        users_df,
        ("a", 'Ruiz, "Ana"\nJr', "ana@example.org", 15),
        ("b", None, None, None),
    )


def test_query_accepts_command_line_parameters(spark, run, tmp_path):
    run(
        "query read_hour_with_offset --data {data} --set instant=2021-02-15T09:30-05:00 --output {work}/hour"
    )
    assert spark.read.parquet(str(tmp_path / "hour")).select(
        "day", "hour"
    ).distinct().collect() == [(15, 14)]
    with pytest.raises(SystemExit, match="has no parameter"):
        run("query app_bytes_1h --data {data} --set day=monday")


def test_list_prints_every_query_with_description(run, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys() and all(
        descriptions.values()
    )


def test_rejects_run_hour_without_utc_offset(run, capsys):
    with pytest.raises(SystemExit):
        run(
            f"usage-hour {STORE_ARGS} {ARCHIVE_ARGS} --history {{work}}/history --run-hour 2021-02-15T14:00"
        )
    assert "no UTC offset" in capsys.readouterr().err


def test_kafka_options_combine_cli_args_and_session_config(spark):
    # The broker address is a placeholder; no connection is made.
    line = "quarantine --brokers broker.example:9092 --topic usage --topic-option startingOffsets=earliest"
    args = cli.build_parser().parse_args(
        shlex.split(f"{line} --checkpoints c --archive a --target t")
    )
    with settings(spark, {"spark.cellmeter.kafka.security.protocol": "SSL"}):
        options = cli.JobContext(args, spark).topic.reader_options()
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "usage",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "kafka.security.protocol": "SSL",
        "startingOffsets": "earliest",
    }
