"""Maintain one correct row per key in hourly tables that multiple runs contribute to.

An hour's usage can come from its own archive partition, mispartitioned rows in other partitions, and records
merged later. Bytes are additive across these origins, but fraud flags, percentages and distinct counts are not. Each
serving table therefore has a ledger, ``<table>_parts``, of partial aggregates by origin. A run replaces the partials
for its origins and recomputes the affected hours from all their partials, so runs are idempotent and order-independent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter.functions.time import hour_partition_columns
from cellmeter.metrics import Metric
from cellmeter.operators.joins import null_safe_anti_join
from cellmeter.schemas import BOOLEAN, HOUR_PARTITION, columns
from cellmeter.session import side_by_side
from cellmeter.stores.base import Hours, Store
from cellmeter.stores.tables import Table

# The source archive partition of a partial aggregate, or ``merged`` if it came from merged topic records.
ORIGIN_SCHEMA = columns(HOUR_PARTITION, merged=BOOLEAN)


def is_merged() -> Column:
    return F.col("merged").eqNullSafe(True)


@dataclass(frozen=True)
class Ledger:
    """A serving table, the schema of its partial aggregates (excluding origin), and its final aggregation function."""

    table: Table
    part_columns: StructType
    whole: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, metric: Metric) -> "Ledger":
        partial_schema = StructType(
            [field for field in metric.table.schema if field.name != "fraude"]
        )
        return cls(metric.table, partial_schema, metric.added_up)

    def parts_table(self, store: Store) -> Table:
        return replace(
            self.table,
            name=f"{store.name_of(self.table)}_parts",
            schema=columns(self.part_columns, ORIGIN_SCHEMA),
        )

    def enter(
        self, store: Store, partials: DataFrame, hours: Hours, replacing: Column
    ) -> None:
        """Within ``hours``, overwrite ledger rows whose origin matches ``replacing`` with ``partials``, then publish.

        If another writer stored totals in the serving table for an hour with no ledger rows, they are first imported
        as partial aggregates from that hour's own partition.
        """
        ledger_table = self.parts_table(store)
        store.prepare(ledger_table)
        store.prepare(self.table)
        existing = store.read(ledger_table, hours)
        if set(self.part_columns.names) <= set(self.table.schema.names):
            untracked = null_safe_anti_join(
                store.read(self.table, hours),
                existing.select("date").distinct(),
                ["date"],
            )
            imported = untracked.select(*self.part_columns.names).withColumns(
                hour_partition_columns(F.unix_seconds("date"))
            )
            existing = existing.union(ledger_table.conform(imported))
        store.replace(
            ledger_table,
            existing.where(~replacing).union(ledger_table.conform(partials)),
            hours,
        )
        store.replace(self.table, self.whole(store.read(ledger_table, hours)), hours)


def write_ledger_totals(
    store: Store,
    metrics: Sequence[Metric],
    totals: DataFrame,
    hours: Hours,
    replacing: Column,
) -> None:
    """Write shared totals and their origin columns to each metric's ledger concurrently."""
    origin_cols = [name for name in ORIGIN_SCHEMA.names if name in totals.columns]

    def update_ledger(metric: Metric) -> None:
        ledger = Ledger.of(metric)
        ledger.enter(
            store,
            metric.own_totals(totals).select(*ledger.part_columns.names, *origin_cols),
            hours,
            replacing,
        )

    side_by_side(store.spark, update_ledger, metrics)
