"""Enrich the usage stream with user metadata."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.folders import Folder
from cellmeter.operators.messages import decode
from cellmeter.operators.users import enrich
from cellmeter.schemas import BIGINT, TEXT, TOPIC_POSITION, USAGE_MESSAGE, columns
from cellmeter.sources.topic import Topic
from cellmeter.streaming.runner import StreamGroup, foreach_batch_writer

ENRICHED_RECORD = columns(
    TOPIC_POSITION, USAGE_MESSAGE, name=TEXT, email=TEXT, quota=BIGINT
)


def start_enrichment(
    streams: StreamGroup,
    topic: Topic,
    read_users: Callable[[], DataFrame],
    output_root: str,
) -> None:
    """Join each record to its matching user rows and write the result, reloading users for each micro-batch.

    Users added while the stream is running are picked up by the next batch. Each batch is written to its own
    partition, which is overwritten if the batch is replayed.
    """

    def write_enriched_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich(batch_df, read_users()).withColumn(
            "batch", F.lit(batch_id)
        )
        writer = enriched_df.write.partitionBy("batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(output_root)

    Folder(streams.spark, output_root).make()
    streams.start(
        "enrichment",
        foreach_batch_writer(
            decode(topic.stream(), *TOPIC_POSITION.names), write_enriched_batch
        ),
    )


def read_enriched(spark: SparkSession, output_root: str) -> DataFrame:
    return (
        spark.read.schema(ENRICHED_RECORD)
        .parquet(output_root)
        .select(*ENRICHED_RECORD.names)
    )
