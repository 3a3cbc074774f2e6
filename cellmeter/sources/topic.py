"""Readers for the usage topic, backed by a Kafka broker or by files of captured records."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter.folders import Folder
from cellmeter.functions.time import MINUTE, Instant, parse_instant
from cellmeter.operators.joins import probe
from cellmeter.schemas import TOPIC_RECORD
from cellmeter.session import parallelism

KAFKA_SETTINGS_PREFIX = "spark.cellmeter.kafka."
PROBE_SECONDS = 10 * MINUTE


class Topic(Protocol):
    """A source of rows with the ``TOPIC_RECORD`` schema."""

    def stream(self) -> DataFrame:
        """Return all records as a streaming DataFrame."""

    def probe(self) -> DataFrame:
        """Return a representative sample as a batch. It is only used to distribute work and never affects results."""


@dataclass(frozen=True)
class KafkaTopic:
    """A live topic. ``options`` (credentials, starting offsets, rate limits) are passed to Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )

    def probe(self) -> DataFrame:
        start_options = {
            "startingTimestamp": str(int(time.time() - PROBE_SECONDS) * 1000),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.reader_options() | start_options)
            .load()
        )

    def reader_options(self) -> dict[str, str]:
        # Spark splits the offset ranges into this many evenly sized tasks, so a hot partition is read in parallel.
        defaults = {"minPartitions": str(parallelism(self.spark))}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **defaults,
            **self.options,
        }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to the ``TOPIC_RECORD`` schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file, or by a directory that may receive new files."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        return stream_files(self.spark, self.path, TOPIC_RECORD, self.options)

    def batch(self) -> DataFrame:
        """Read the currently available records as a batch."""
        return self.spark.read.schema(TOPIC_RECORD).parquet(self.path)

    def probe(self) -> DataFrame:
        return probe(self.batch())


@dataclass(frozen=True)
class TopicAsOf:
    """A point-in-time view of a topic, for replaying the records received before ``instant``."""

    topic: Topic
    instant: Instant

    def stream(self) -> DataFrame:
        return self.topic.stream().where(
            F.col("received_at") < F.lit(parse_instant(self.instant))
        )

    def probe(self) -> DataFrame:
        return self.topic.probe()


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so convert a single file's path to a matching glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)
