"""Validate topic records and quarantine the invalid ones for review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.time import is_valid_epoch
from cellmeter.operators.messages import with_parsed_message
from cellmeter.schemas import BIGINT, TEXT, TOPIC_RECORD, columns
from cellmeter.sources.topic import Topic
from cellmeter.streaming.runner import StreamGroup

QUARANTINED_RECORD = columns(TOPIC_RECORD, reason=TEXT, payload_size=BIGINT)


def start_quarantine(
    streams: StreamGroup, topic: Topic, archive_root: str, quarantine_root: str
) -> None:
    """Archive valid messages and quarantine invalid records with their raw payload and rejection reason.

    Rejection counts per reason are reported in the query progress under the observed metric ``rejects``.
    """
    rules = _rejection_rules()
    rejection_reason = F.coalesce(
        *(F.when(condition, reason) for reason, condition in rules.items())
    )
    validated_df = with_parsed_message(topic.stream()).withColumn(
        "reason", rejection_reason
    )
    rejected_df = (
        validated_df.where(F.col("reason").isNotNull())
        .select(
            *TOPIC_RECORD.names,
            "reason",
            F.octet_length("value").cast("bigint").alias("payload_size")
        )
        .observe(
            "rejects",
            *(F.count_if(F.col("reason") == reason).alias(reason) for reason in rules)
        )
    )
    streams.to_archive(
        "accepted",
        validated_df.where(F.col("reason").isNull()).select("message.*"),
        archive_root,
    )
    streams.to_folder(
        "quarantine", rejected_df, quarantine_root, by_day_of="received_at"
    )


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return (
        spark.read.schema(QUARANTINED_RECORD)
        .parquet(quarantine_root)
        .select(*QUARANTINED_RECORD.names)
    )


def count_rejects_per_reason(quarantined_df: DataFrame) -> dict[str, int]:
    count_exprs = [
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in _rejection_rules()
    ]
    return quarantined_df.agg(*count_exprs).first().asDict()


def _rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its condition. The first matching rule takes precedence."""
    return {
        "unreadable": F.col("message").isNull(),
        "bad_timestamp": ~is_valid_epoch("message.timestamp").eqNullSafe(True),
        "no_id": F.col("message.id").isNull(),
        "no_bytes": F.col("message.bytes").isNull(),
    }
