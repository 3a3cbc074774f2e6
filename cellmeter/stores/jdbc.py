"""JDBC store for the relational database tables that dashboards query."""

import itertools
import math
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.time import HOUR, MICROS_PER_SECOND
from cellmeter.session import is_local, java_class, get_settings_by_prefix
from cellmeter.stores.base import (
    Hours,
    Span,
    Store,
    collect_distinct_hours,
    merge_into_spans,
)
from cellmeter.stores.tables import Table

JDBC_SETTINGS_PREFIX = "spark.cellmeter.jdbc."
DEFAULT_PROPERTIES = {
    "batchsize": "10000",
    "fetchsize": "10000",
    # Compare strings in Spark, as the database may ignore case or trailing spaces. Hours use explicit predicates.
    "pushDownPredicate": "false",
}
MAX_LOAD_ATTEMPTS = 8
DEFAULT_CONNECTIONS = 8
DEFAULT_ROWS_PER_TRANSACTION = 5_000_000

_TASK, _FIRST = "load_task", "load_first"
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_COUNTER_BITS = 33


class JdbcStore(Store):
    """Store backed by the database at ``url``.

    ``properties`` holds ``driver``, ``user``, ``password`` and any Spark JDBC option. The ``connections`` property
    limits the number of parallel connections that executors use to read or write a table.

    Spark commits each task separately, so writes go to a staging table first. They are then copied to the target in
    a single transaction, or in one transaction per hour if they exceed ``rowsPerTransaction`` rows. Readers never
    see a partially written hour, and failed loads and task retries do not affect the target table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, names)
        self.url = url
        self._properties = {**DEFAULT_PROPERTIES, **(properties or {})}
        self.connections = int(self._properties.pop("connections", DEFAULT_CONNECTIONS))
        self.rows_per_transaction = int(
            self._properties.pop("rowsPerTransaction", DEFAULT_ROWS_PER_TRANSACTION)
        )
        self._id_bounds: dict[tuple[str, int], list[str]] = {}

    @classmethod
    def from_settings(
        cls, spark: SparkSession, names: Mapping[str, str] | None = None
    ) -> "JdbcStore":
        """The database named by the session's ``spark.cellmeter.jdbc.*`` settings: ``url`` and any properties.

        A local session without them gets a new embedded database, which only this process can see.
        """
        properties = get_settings_by_prefix(spark, JDBC_SETTINGS_PREFIX)
        if "url" in properties:
            return cls(spark, properties.pop("url"), properties, names)
        return cls.embedded(spark, names)

    @classmethod
    def embedded(
        cls, spark: SparkSession, names: Mapping[str, str] | None = None
    ) -> "JdbcStore":
        """Create a store backed by a new in-memory Derby database, for running jobs locally."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {JDBC_SETTINGS_PREFIX}url"
            )
        system_properties = java_class(spark, "java.lang.System").getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", names=names
        )

    def prepare(self, table: Table) -> None:
        self._write(table.no_rows(self.spark), self.name_of(table), "ignore")

    def read(
        self, table: Table, starts: Collection[int] | None = None, length: int = HOUR
    ) -> DataFrame:
        if table.time is not None:
            predicates = self._time_slices(
                table, self.occupied_hours(table) if starts is None else starts, length
            )
        else:
            predicates = (
                self._id_slices(table) if "id" in table.schema.names else ["1 = 1"]
            )
        if not predicates:
            return table.no_rows(self.spark)
        return self._read(self.name_of(table), predicates).select(*table.schema.names)

    def version(self, table: Table) -> tuple:
        """Return a checksum, since external writers may modify the table. Scans the rows without shuffling them."""
        return tuple(
            self.read(table)
            .agg(F.count("*"), F.sum(F.hash(F.to_json(F.struct("*")))))
            .first()
        )

    def occupied_hours(self, table: Table) -> set[int]:
        return self._hours_in(self.name_of(table), table.time)

    def latest_second(self, table: Table) -> int | None:
        [latest] = self._values(
            f"SELECT MAX({self._quote(table.time)}) FROM {self.name_of(table)}"
        )
        return None if latest is None else latest.getTime() // 1000

    def append(self, table: Table, rows: DataFrame) -> None:
        self.replace(table, rows, hours=())

    def replace(self, table: Table, rows: DataFrame, hours: Hours) -> None:
        hours_to_replace = set(hours)
        with self._loaded(table, rows) as staging_table:
            if (
                self._values(f"SELECT COUNT(*) FROM {staging_table}")[0]
                <= self.rows_per_transaction
            ):
                self._move(
                    table,
                    staging_table,
                    [
                        self._within(table, span)
                        for span in merge_into_spans(hours_to_replace)
                    ],
                )
                return
            self._execute(
                f"CREATE INDEX load_{uuid.uuid4().hex[:12]} ON {staging_table} ({self._quote(table.time)})"
            )
            for hour in sorted(
                hours_to_replace | self._hours_in(staging_table, table.time)
            ):
                hour_predicate = self._within(table, *merge_into_spans([hour]))
                self._move(
                    table,
                    staging_table,
                    [hour_predicate] if hour in hours_to_replace else [],
                    hour_predicate,
                )

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        with self._loaded(table, rows) as staging_table:
            self._move(table, staging_table, delete_where=["1 = 1"])

    def _move(
        self,
        table: Table,
        staging_table: str,
        delete_where: list[str],
        insert_where: str = "1 = 1",
    ) -> None:
        """Delete matching rows from the target table and insert staged rows in a single transaction."""
        table_name = self.name_of(table)
        columns = self._quote(*table.schema.names)
        insert_sql = f"INSERT INTO {table_name} ({columns}) SELECT {columns} FROM {staging_table} WHERE {insert_where}"
        self._execute(
            *(
                f"DELETE FROM {table_name} WHERE {predicate}"
                for predicate in delete_where
            ),
            insert_sql,
        )

    @contextmanager
    def _loaded(self, table: Table, rows: DataFrame) -> Iterator[str]:
        """Yield the name of a temporary staging table holding each row exactly once, tagged with its partition ID."""
        is_first_row = F.monotonically_increasing_id() % 2**_ROW_COUNTER_BITS == 0
        tagged_df = (
            table.conform(rows)
            .repartition(self.connections, *(table.key or table.schema.names))
            .withColumns(
                {_TASK: F.spark_partition_id(), _FIRST: is_first_row.cast("int")}
            )
        )
        staging_table = f"{self.name_of(table)}_load_{uuid.uuid4().hex[:12]}"
        self._write(tagged_df.limit(0), staging_table, "errorifexists")
        try:
            self._fill(staging_table, tagged_df)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, tagged_df: DataFrame) -> None:
        """Load the staging table, retrying until no partition is duplicated.

        Spark reruns a task if its executor is lost after committing but before reporting success. Such a partition
        has more than one first-row marker, and only its rows are deleted and rewritten.
        """
        task_col = self._quote(_TASK)
        first_col = self._quote(_FIRST)
        duplicates_sql = f"SELECT {task_col} FROM {staging_table} WHERE {first_col} = 1 GROUP BY {task_col} HAVING COUNT(*) > 1"
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(tagged_df, staging_table, "append")
            duplicate_partitions = [
                int(partition_id) for partition_id in self._values(duplicates_sql)
            ]
            if not duplicate_partitions:
                return
            self._execute(
                f"DELETE FROM {staging_table} WHERE {task_col} IN ({', '.join(map(str, duplicate_partitions))})"
            )
            tagged_df = tagged_df.where(F.col(_TASK).isin(duplicate_partitions))
        raise RuntimeError(
            f"tasks were repeated in each of {MAX_LOAD_ATTEMPTS} attempts to fill {staging_table}"
        )

    def _hours_in(self, table_name: str, time_col: str) -> set[int]:
        """Return the hours that contain rows, fetching only the min and max timestamp of each 15-minute bucket.

        The database may use any time zone, but a 15-minute bucket never spans two UTC hours.
        """
        quoted_col = self._quote(time_col)
        buckets_sql = (
            f"SELECT {quoted_col} AS instant, CAST({quoted_col} AS DATE) AS on_day, {{fn HOUR({quoted_col})}} AS in_hour, "
            f"FLOOR({{fn MINUTE({quoted_col})}} / 15) AS in_quarter FROM {table_name}"
        )
        bounds_df = self._read(
            f"(SELECT MIN(instant) AS earliest, MAX(instant) AS latest FROM ({buckets_sql}) quarters "
            "GROUP BY on_day, in_hour, in_quarter) quarter_ends"
        )
        return collect_distinct_hours(
            bounds_df.select(F.explode(F.array(*bounds_df.columns)).alias(time_col)),
            time_col,
        )

    def _time_slices(
        self, table: Table, starts: Collection[int], length: int
    ) -> list[str]:
        """Build partition predicates that distribute the given hours or seconds across the connections."""
        chunks = itertools.batched(
            sorted(set(starts)), max(math.ceil(len(starts) / self.connections), 1)
        )
        return [
            " OR ".join(
                self._within(table, span) for span in merge_into_spans(chunk, length)
            )
            for chunk in chunks
        ]

    def _id_slices(self, table: Table) -> list[str]:
        """Build partition predicates for ID ranges with similar row counts, using the database's sort order.

        Stale bounds still cover every row exactly once, so they are cached and recomputed only when the row count
        crosses a power of two.
        """
        table_name = self.name_of(table)
        key = f"CAST({self._quote('id')} AS VARCHAR(200))"
        row_count = int(
            self._values(f"SELECT COUNT(*) FROM {table_name} WHERE {key} IS NOT NULL")[
                0
            ]
        )
        if (table_name, row_count.bit_length()) not in self._id_bounds:
            sorted_ids_sql = (
                f"SELECT {key} FROM {table_name} WHERE {key} IS NOT NULL ORDER BY 1"
            )
            offsets = sorted(
                {row_count * i // self.connections for i in range(self.connections)}
                - {0}
            )
            boundary_ids = (
                self._values(
                    f"{sorted_ids_sql} OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"
                )
                for offset in offsets
            )
            self._id_bounds[table_name, row_count.bit_length()] = list(
                map(self._dialect.compileValue, itertools.chain(*boundary_ids))
            )
        bounds = self._id_bounds[table_name, row_count.bit_length()]
        if not bounds:
            return ["1 = 1"]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}"
            for low, high in itertools.pairwise(bounds)
        ]
        return [
            f"{key} IS NULL OR {key} < {bounds[0]}",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _within(self, table: Table, span: Span) -> str:
        start, end = map(self._timestamp_literal, span)
        return f"{self._quote(table.time)} BETWEEN {start} AND {end}"

    def _timestamp_literal(self, epoch_micros: int) -> str:
        timestamp = java_class(self.spark, "java.sql.Timestamp")(
            epoch_micros // MICROS_PER_SECOND * 1000
        )
        timestamp.setNanos(epoch_micros % MICROS_PER_SECOND * 1000)
        return self._dialect.compileValue(timestamp)

    def _quote(self, *names: str) -> str:
        return ", ".join(self._dialect.quoteIdentifier(name) for name in names)

    @cached_property
    def _dialect(self):
        return java_class(self.spark, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self._properties
        )

    def _write(self, rows: DataFrame, table_name: str, mode: str) -> None:
        rows.write.jdbc(self.url, table_name, mode, self._properties)

    def _execute(self, *sql_statements: str) -> None:
        with self._transaction() as statement:
            for sql in sql_statements:
                statement.executeUpdate(sql)

    def _values(self, query: str) -> list:
        """Run a query on the driver and return its first column. Intended for small result sets."""
        with self._transaction() as statement:
            result_set = statement.executeQuery(query)
            return [result_set.getObject(1) for _ in iter(result_set.next, False)]

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in its own transaction, for SQL that Spark cannot issue."""
        if "driver" in self._properties:
            registry = java_class(
                self.spark,
                "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry",
            )
            registry.register(self._properties["driver"])
        properties = java_class(self.spark, "java.util.Properties")()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java_class(self.spark, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
