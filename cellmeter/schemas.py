"""Explicit input schemas. No schema is inferred, and all columns are nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable column per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


TOPIC_POSITION = columns(topic_partition=BIGINT, topic_offset=BIGINT)
TOPIC_RECORD = columns(TOPIC_POSITION, received_at=TIMESTAMP, value=BINARY)

# ``timestamp`` is the event time from the device's clock in epoch seconds, and ``id`` is the device ID.
USAGE_MESSAGE = columns(
    timestamp=BIGINT, id=TEXT, antenna_id=TEXT, bytes=BIGINT, app=TEXT
)

HOUR_PARTITION = columns(year=INT, month=INT, day=INT, hour=INT)
STORED_USAGE = columns(USAGE_MESSAGE, HOUR_PARTITION)

# ``quota`` is the number of bytes allowed per hour.
USER = columns(id=TEXT, name=TEXT, email=TEXT, quota=BIGINT)
USER_REQUEST = columns(USER, request_id=BIGINT, valid_from=TIMESTAMP)

ANTENNA = columns(id=TEXT, model=TEXT, version=TEXT)
ANTENNA_REPORT = columns(
    HOUR_PARTITION, timestamp=TIMESTAMP, id=TEXT, metric=TEXT, value=BIGINT
)
