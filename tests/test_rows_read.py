"""Tests that jobs scan only the rows they need and avoid redundant reads."""

from itertools import product

import pyarrow.parquet as pq
import pytest

from cellmeter import schemas
from cellmeter.functions.time import HOUR, is_partition_before, in_hour_partitions
from cellmeter.plans.backfill import backfill
from cellmeter.plans.ledger import Ledger
from cellmeter.plans.plain_tables import append_missing_totals
from cellmeter.sources.archive import read_archive, read_hours
from cellmeter.stores.parquet import ParquetStore
from cellmeter.stores.tables import APP_1H_SUM, EMAIL_1H_SUM
from tests.support import (
    FEB_15,
    FEB_16,
    create_arrow_table,
    assert_rows,
    utc_datetime,
    create_df,
    create_usage_df,
    make_usage_row,
)

TWO_PM = FEB_15 + 14 * HOUR


@pytest.fixture
def flat_export(tmp_path):
    """Return a function that writes usage to one Parquet file, one row per row group, and returns its path."""

    def write(rows):
        pq.write_table(
            create_arrow_table(schemas.STORED_USAGE, rows),
            tmp_path / "usage.parquet",
            row_group_size=1,
        )
        return str(tmp_path / "usage.parquet")

    return write


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows output by its first file scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


def test_partition_filters_skip_non_matching_row_groups(spark, flat_export):
    export_path = flat_export(
        [make_usage_row(FEB_15 + hour * HOUR) for hour in range(48)]
    )
    assert (
        count_scanned_rows(read_hours(spark, export_path, [utc_datetime(TWO_PM)])) == 1
    )
    assert (
        count_scanned_rows(
            read_hours(
                spark, export_path, [utc_datetime(TWO_PM), utc_datetime(TWO_PM + HOUR)]
            )
        )
        == 2
    )
    assert (
        count_scanned_rows(
            read_archive(spark, export_path).where(
                is_partition_before(utc_datetime(TWO_PM))
            )
        )
        == 14
    )


def test_partition_filters_and_their_negations_handle_null_invalid_and_duplicate_values(
    spark, flat_export
):
    partitions = (
        list(
            product(
                [None, 2020, 2021, 2022],
                [None, -1, 2, 13],
                [None, 14, 15, 16],
                [None, 3, 14, 99],
            )
        )
        * 2
    )
    usage_df = read_archive(
        spark, flat_export([(*[None] * 5, *partition) for partition in partitions])
    )
    cases = [
        (in_hour_partitions(), lambda partition: False),
        (
            in_hour_partitions(utc_datetime(TWO_PM)),
            lambda partition: partition == (2021, 2, 15, 14),
        ),
        (
            in_hour_partitions(utc_datetime(TWO_PM), utc_datetime(FEB_16 + 3 * HOUR)),
            lambda partition: partition in [(2021, 2, 15, 14), (2021, 2, 16, 3)],
        ),
        (
            is_partition_before(utc_datetime(TWO_PM)),
            lambda partition: None not in partition and partition < (2021, 2, 15, 14),
        ),
    ]
    partitions_df = usage_df.select(*schemas.HOUR_PARTITION.names)
    for condition, should_match in cases:
        assert_rows(
            partitions_df.where(condition),
            *(partition for partition in partitions if should_match(partition))
        )
        assert_rows(
            partitions_df.where(~condition),
            *(partition for partition in partitions if not should_match(partition))
        )


def test_backfill_scans_only_aggregates_for_each_tables_dimension(
    spark, users, tmp_path, monkeypatch
):
    scanned_counts = {}

    def record_scanned_count(ledger, store, partial_sums_df, *_):
        scanned_counts[ledger.table.name] = count_scanned_rows(partial_sums_df)

    monkeypatch.setattr(Ledger, "enter", record_scanned_count)
    usage_df = create_usage_df(
        spark,
        make_usage_row(TWO_PM),
        make_usage_row(TWO_PM, antenna=None),
        make_usage_row(TWO_PM, "b", antenna=""),
    )
    backfill(
        usage_df,
        users,
        ParquetStore(spark, str(tmp_path / "tables")),
        str(tmp_path / "progress"),
    )
    assert scanned_counts == {
        "app_1h_sum": 1,
        "antenna_1h_sum": 3,
        "email_1h_sum": 2,
        "userQuotes_1h": 2,
    }


def test_append_missing_totals_persists_once_and_reads_only_overlapping_hours(
    spark, users, tmp_path, monkeypatch
):
    store = ParquetStore(spark, str(tmp_path))
    append_missing_totals(
        create_usage_df(spark, make_usage_row(TWO_PM - HOUR), make_usage_row(TWO_PM)),
        users,
        store,
    )
    original_persist = type(users).persist
    original_read = store.read
    persisted_dfs = []
    read_calls = []
    monkeypatch.setattr(
        type(users),
        "persist",
        lambda df: persisted_dfs.append(df) or original_persist(df),
    )
    monkeypatch.setattr(
        store,
        "read",
        lambda table, *args: read_calls.append(args) or original_read(table, *args),
    )
    append_missing_totals(
        create_usage_df(spark, make_usage_row(TWO_PM), make_usage_row(TWO_PM + HOUR)),
        users,
        store,
    )
    assert len(persisted_dfs) == 1
    assert read_calls == [([TWO_PM],)] * 3


def test_append_missing_totals_adds_null_and_empty_keys_to_existing_hours(
    spark, tmp_path
):
    store = ParquetStore(spark, str(tmp_path))
    existing_rows = [
        (None, utc_datetime(TWO_PM), 500),
        ("chat", utc_datetime(TWO_PM + 1800), 7),
        ("", utc_datetime(TWO_PM + HOUR), None),
    ]
    store.append_new(APP_1H_SUM, create_df(spark, APP_1H_SUM.schema, existing_rows))
    users_df = create_df(
        spark, schemas.USER, [("a", None, None, None), (None, None, "e", 1)] * 2
    )
    usage_rows = [
        make_usage_row(hour, app=app)
        for hour in (TWO_PM, TWO_PM + HOUR)
        for app in (None, "")
    ]
    usage_rows += [
        make_usage_row(TWO_PM, size=None),
        make_usage_row(TWO_PM, None),
        (None,) * 9,
    ]
    expected_new_rows = [
        ("", utc_datetime(TWO_PM), 20),
        ("chat", utc_datetime(TWO_PM), None),
        (None, utc_datetime(TWO_PM + HOUR), 20),
    ]
    for rows in ([], usage_rows, usage_rows):
        append_missing_totals(create_usage_df(spark, *rows), users_df, store)
    assert_rows(store.read(APP_1H_SUM), *existing_rows, *expected_new_rows)
    assert_rows(
        store.read(EMAIL_1H_SUM),
        (None, utc_datetime(TWO_PM), 40),
        (None, utc_datetime(TWO_PM + HOUR), 40),
    )
