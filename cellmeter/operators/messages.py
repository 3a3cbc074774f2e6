"""Parse topic records into usage messages. All functions support both batch and streaming DataFrames."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cellmeter.functions.time import is_valid_epoch
from cellmeter.schemas import USAGE_MESSAGE

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_message(records: DataFrame) -> DataFrame:
    """Parse ``value`` into a ``message`` struct, which is null unless the payload is a single UTF-8 JSON object.

    A field that is missing or has the wrong type becomes null without affecting the other fields.

    ``from_json`` ignores text after the first object and returns the same result for ``{}`` and malformed input.
    The payload is therefore wrapped in an array and followed by a sentinel, which is parsed as the second element
    only if the payload was one well-formed value. The sentinel is generated randomly for each query, so producers
    cannot forge it. Unpacking the array with a generator also blocks predicate pushdown, which would repeat the
    parse for each downstream filter.
    """
    sentinel = secrets.token_hex(12)
    payload = F.try_validate_utf8(F.col("value").cast("string"))
    wrapped_payload = F.concat(F.lit("["), payload, F.lit(f',{{"id":"{sentinel}"}}]'))
    is_well_formed = (F.size("items") == 2) & (F.get("items", 1)["id"] == sentinel)
    return (
        records.withColumn(
            "items",
            F.from_json(wrapped_payload, ArrayType(USAGE_MESSAGE), _STRICT_JSON),
        )
        .withColumn(
            "message", F.explode_outer(F.when(is_well_formed, F.slice("items", 1, 1)))
        )
        .drop("items")
    )


def decode(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the message fields for each record. Malformed payloads yield all-null fields."""
    return with_parsed_message(records).select(*passthrough_cols, "message.*")


def filter_valid_timestamps(usage: DataFrame) -> DataFrame:
    """Return the usage rows with a valid epoch timestamp."""
    return usage.where(is_valid_epoch("timestamp"))


def is_future_dated(max_lead_seconds: int | None) -> Column:
    """Check whether ``timestamp`` is more than ``max_lead_seconds`` after ``received_at``; false if no limit is set."""
    if max_lead_seconds is None:
        return F.lit(False)
    return F.col("timestamp") > F.unix_seconds("received_at") + max_lead_seconds
