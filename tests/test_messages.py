"""Tests for decoding topic records."""

from cellmeter import schemas
from cellmeter.operators.messages import decode, with_parsed_message
from cellmeter.sources.topic import from_kafka
from tests.support import assert_rows, utc_datetime, create_df

# All payloads are synthetic, and most are intentionally corrupted.
VALID_PAYLOADS = {
    b'{"timestamp":5,"id":"a","antenna_id":"n","bytes":-7,"app":"chat"}': (
        5,
        "a",
        "n",
        -7,
        "chat",
    ),
    b' {\n"app" : "caf\\u00e9\\n" , "extra": {"id": "inner"}, "timestamp": 5}\n': (
        5,
        None,
        None,
        None,
        "café\n",
    ),
    b'{"timestamp":"5","id":"a","bytes":1.5}': (None, "a", None, None, None),
    b'{"bytes":9223372036854775808,"id":"a","timestamp":1e3}': (
        None,
        "a",
        None,
        None,
        None,
    ),
    b'{"bytes":9223372036854775807,"timestamp":[1],"id":"a"}': (
        None,
        "a",
        None,
        2**63 - 1,
        None,
    ),
    b'{"id":12,"app":true,"bytes":{"bytes":1},"antenna_id":""}': (
        None,
        "12",
        "",
        None,
        "true",
    ),
    b'{"ID":"a","Bytes":1}': (None, None, None, None, None),
    b"{}": (None, None, None, None, None),
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"hello",
    b"null",
    b"12",
    b'[{"id":"a"}]',
    b'{"id":"a","bytes":1',
    b'{"id":"a"} and more',
    b'{"id":"a"},{"id":"b"}',
    b"{'id':'a'}",
    b'{"id":"a","bytes":NaN}',
    b'{"id":"\xff"}',
    b'{"timestamp":5,"id":"a","bytes":7}],"x":[1',
    b'{"timestamp":5,"id":"a","bytes":7}],"complete":true} junk',
    b'],"payloads":[{"timestamp":5,"id":"a","bytes":7}',
    b'{"timestamp":5,"id":"a","bytes":7},{"id":"seal"}] junk',
    b'{"timestamp":5,"id":"a","bytes":7}]',
    b'{"timestamp":5,"id":"a","bytes":[7',
]


def create_records_df(spark, payloads):
    return create_df(
        spark,
        schemas.columns(value=schemas.BINARY),
        [(payload,) for payload in payloads],
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    decoded_df = decode(create_records_df(spark, VALID_PAYLOADS), "value")
    assert_rows(
        decoded_df, *((payload, *fields) for payload, fields in VALID_PAYLOADS.items())
    )


def test_malformed_payload_decodes_to_all_null_row(spark):
    assert_rows(
        decode(create_records_df(spark, MALFORMED_PAYLOADS)),
        *[(None,) * 5] * len(MALFORMED_PAYLOADS)
    )


def test_distinguishes_malformed_payload_from_object_without_known_fields(spark):
    malformed_df = with_parsed_message(
        create_records_df(spark, [*VALID_PAYLOADS, *MALFORMED_PAYLOADS])
    ).where("message IS NULL")
    assert_rows(
        malformed_df.select("value"), *((payload,) for payload in MALFORMED_PAYLOADS)
    )


def test_converts_kafka_rows_to_topic_records(spark):
    kafka_df = spark.createDataFrame(
        [(b"key", b"{}", "usage", 3, 41, utc_datetime(60), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    records_df = from_kafka(kafka_df)
    assert records_df.schema == schemas.TOPIC_RECORD
    assert_rows(records_df, (3, 41, utc_datetime(60), b"{}"))
