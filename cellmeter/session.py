"""Helpers for creating and configuring a Spark session and running actions in it."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has the statistics that time filters need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording Python call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MIN_CLUSTER_TASKS = 200
SMALL_TASK_BYTES = 16 << 20


def build_session(
    app_name: str = "cellmeter", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with the driver and executors in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the target task count. A minimum applies on clusters, since executors may still be starting."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, MIN_CLUSTER_TASKS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot size: the configured value, or else ``parallelism``."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or parallelism(spark)
    )


def java_class(spark: SparkSession, class_name: str):
    """Look up a class in the session's JVM, for file system and JDBC calls that PySpark does not wrap."""
    return getattr(spark._jvm, class_name)


def enable_overflow_checks(spark: SparkSession) -> None:
    """Enable ANSI mode if it is off, because 64-bit sums otherwise overflow silently."""
    if spark.conf.get("spark.sql.ansi.enabled").lower() != "true":
        spark.conf.set("spark.sql.ansi.enabled", "true")


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps target file and shuffle partition sizes at ``SMALL_TASK_BYTES``.

    Spark sizes tasks by compressed bytes. Usage data is about 20 times larger in memory, so a default-sized task
    spills if it has to hold most of its rows.
    """
    parse_bytes = java_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return settings(
        spark,
        {
            key: str(min(parse_bytes(spark.conf.get(key)), SMALL_TASK_BYTES))
            for key in size_keys
        },
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def side_by_side[T](
    spark: SparkSession, action: Callable[[T], None], items: Iterable[T]
) -> None:
    """Run one Spark action per item concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    for future in futures:
        future.result()
