"""Capture late messages that the one-minute windows would silently drop.

Messages pass through the same query as the windowed aggregations, so both share one watermark. Each message is
either counted in its window or recorded as late, but never both.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.lateness import LATENESS_SECONDS, is_closed
from cellmeter.schemas import TOPIC_POSITION
from cellmeter.session import cached
from cellmeter.stores.base import Store
from cellmeter.stores.tables import DELIVERY_WATERMARKS, LATE_MESSAGES
from cellmeter.streaming.runner import BatchAction

log = logging.getLogger(__name__)

MESSAGE_COLUMNS = (*TOPIC_POSITION.names, "timestamp", "id", "bytes", "received_at")
# Make Spark drop late rows using the same watermark as ``operators.lateness``, not the previous micro-batch's.
SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def make_late_message_writer(store: Store, state_store: Store) -> BatchAction:
    """Return a batch action that takes the messages being aggregated and appends the late ones to ``late_messages``.

    ``state_store`` tracks the max timestamp of the latest micro-batch separately from that of all earlier ones, so a
    replayed micro-batch gets the same watermark.
    """
    state_store.prepare(DELIVERY_WATERMARKS)
    append = store.stream_appender(LATE_MESSAGES)

    def write_late_messages(messages_df: DataFrame, batch_id: int) -> None:
        previous_df = state_store.read(DELIVERY_WATERMARKS).where(
            F.col("delivery") < batch_id
        )
        max_event_time = previous_df.agg(F.max("timestamp")).first()[0]
        state_store.overwrite(
            DELIVERY_WATERMARKS,
            _delivery_watermark(previous_df, batch_id - 1).union(
                _delivery_watermark(messages_df, batch_id)
            ),
        )
        if max_event_time is not None:
            watermark = F.lit(max_event_time - LATENESS_SECONDS)
            late_df = (
                messages_df.where(is_closed(watermark))
                .select(*MESSAGE_COLUMNS)
                .distinct()
            )
            with cached(
                late_df.withColumns({"delivery": F.lit(batch_id), "cutoff": watermark})
            ) as output_df:
                if late_count := output_df.count():
                    log.warning(
                        "%d records of delivery %d came too late", late_count, batch_id
                    )
                    append(output_df)

    return write_late_messages


def count_late_per_delivery(late_df: DataFrame) -> dict[int, int]:
    """Count late records per delivery (micro-batch), omitting deliveries that have none."""
    return dict(sorted(late_df.groupBy("delivery").count().collect()))


def _delivery_watermark(df: DataFrame, batch_id: int) -> DataFrame:
    return df.agg(
        F.lit(batch_id).alias("delivery"), F.max("timestamp").alias("timestamp")
    )
