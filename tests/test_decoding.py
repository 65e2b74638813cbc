"""Tests for decoding arbitrary payloads into typed rows and losslessly encoding events as messages."""

import json
import math
import random
import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from orderloom.functions.text import title_case
from orderloom.plans.events import decode_messages
from orderloom.plans.topic_audits import key_audit, schema_drift
from orderloom.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from orderloom.sources.topic import KafkaTopic, from_kafka_records, open_topic
from tests.support import NOON, make_df, make_message, with_offsets, collect_rows

# Synthetic payload fragments, most of them deliberately invalid, mapped to their expected decoded values.
FIELD_CASES = {
    "quantity": {
        "2": 2,
        '"2"': None,
        "2.5": None,
        "2.0": None,
        "2147483648": None,
        "true": None,
        "[1]": None,
    },
    "amount": {
        "5000.004": Decimal("5000.00"),
        "5000.005": Decimal("5000.01"),
        "-1.005": Decimal("-1.01"),
        "1e2": Decimal(100),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "NaN": None,
        '"3.5"': None,
        '"NaN"': None,
        '{"value": 1}': None,
    },
    "product_id": {
        "7": "7",
        "true": "true",
        '" a\\u00e9\\t"': " aé\t",
        '""': "",
        "null": None,
        "[1,2]": "[1,2]",
    },
    "category": {
        "12345678901234567890.123": "12345678901234567890.123",
        '-1.50e3, "amount": NaN, "note": "a \\" 2.0"': "-1.50e3",
        '"2.50 m"': "2.50 m",
    },
    "event_ts": {
        '"2024-03-25"': datetime(2024, 3, 25),
        '"2024-03-25 01:02"': datetime(2024, 3, 25, 1, 2),
        '"2024-03-25T01:02:03.5Z"': datetime(2024, 3, 25, 1, 2, 3, 500000),
        '"2024-03-25T01:02:03+05:30"': datetime(2024, 3, 24, 19, 32, 3),
        '"2024-02-30T00:00:00"': None,
        '"2024"': None,
        '"12:00:00"': None,
        '"now"': None,
        "1711328523": None,
    },
}

# Deliberately invalid payloads. Each mentions order_id, but none is a single valid JSON object.
NON_OBJECT_PAYLOADS = [
    b'{"order_id": "o1", "amount": 1',
    b'{"order_id": "o1"} trailing',
    b'{"order_id": "o1"}{"order_id": "o2"}',
    b'{"order_id": "o1"}}',
    b'{"order_id": "o1"}, "other": 1',
    b'{"order_id": "o1"}, "whole": true}',
    b'{"order_id": "o1"}, {"order_id": "o2"}',
    b'{"order_id": "o1"}, {"order_id": "o2"}]',
    b'{"order_id": "o1"}]',
    b'{"order_id":"o1"},{"_end":true}] junk',
    b'{"order_id": "o1", "tags": [1',
    b'[{"order_id": "o1"}]',
    b"{'order_id': 'o1'}",
    b'{"order_id": "\xff"}',
    b'"order_id"',
]


def make_messages_df(spark, payloads):
    messages = (
        {"msg_partition": 0, "broker_ts": NOON, "msg_value": payload}
        for payload in payloads
    )
    return make_df(spark, "order_messages", with_offsets(messages))


@pytest.mark.parametrize("field", FIELD_CASES)
def test_invalid_field_decodes_to_null_without_affecting_other_fields(spark, field):
    payloads = [
        f'{{"order_id": "o1", "{field}": {fragment}, "city": "Pune"}}'.encode()
        for fragment in FIELD_CASES[field]
    ]
    decoded_df = decode_messages(make_messages_df(spark, payloads)).orderBy(
        "msg_offset"
    )
    expected = [("o1", value, "Pune") for value in FIELD_CASES[field].values()]
    assert collect_rows(decoded_df, "order_id", field, "city") == expected


def test_payload_is_unreadable_unless_it_is_a_single_json_object(spark):
    payloads = [*NON_OBJECT_PAYLOADS, None, b"", b"null", b"42"]
    messages_df = make_messages_df(spark, payloads)
    assert collect_rows(decode_messages(messages_df), *EVENT_FIELDS) == [
        (None,) * 12
    ] * len(payloads)
    assert collect_rows(schema_drift(messages_df), "json_type", "message_count") == [
        ("unreadable", len(payloads))
    ]


def test_schema_drift_detects_json_types_and_uses_last_duplicate_key(spark):
    payload = b'{"a": "2", "b": 2, "c": NaN, "d": null, "e": [1], "f": {"g": 1}, "h": false, "a\\"": 1, "b": "x"}'
    undeclared_df = schema_drift(make_messages_df(spark, [payload])).where(
        "NOT is_declared"
    )
    assert dict(collect_rows(undeclared_df, "field_name", "json_type")) == {
        "a": "string",
        "b": "string",
        "c": "number",
        "d": "null",
        "e": "array",
        "f": "object",
        "h": "boolean",
        'a"': "number",
    }


def test_key_audit_counts_missing_keys_mismatched_keys_and_misrouted_messages(spark):
    partitions_and_keys = [(0, b"o1"), (1, b"o1"), (1, None), (1, b"O1")]
    messages = with_offsets(
        make_message(partition=partition) | {"msg_key": key}
        for partition, key in partitions_and_keys
    )
    assert sorted(
        collect_rows(key_audit(make_df(spark, "order_messages", messages)))
    ) == [(0, 1, 0, 0, 1), (1, 3, 1, 1, 0)]


def test_title_case_matches_reference_implementation(spark):
    def reference_title_case(text):
        is_alnum = [unicodedata.category(char)[0] in "LN" for char in text]
        chars = zip(text, [False, *is_alnum], strict=False)
        return "".join(
            char.lower() if follows_alnum else char.upper()
            for char, follows_alnum in chars
        )

    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aAbZéÉþÞжЖ29 '.-_\t ×́", k=rng.randrange(7)))
        for _ in range(4000)
    ]
    cities_df = make_df(spark, "city_lookup", [{"city": text} for text in texts])
    for text, result in collect_rows(
        cities_df.select("city", title_case(col("city")).alias("titled"))
    ):
        assert result == reference_title_case(text), repr(text)


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/orders")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "orders")
    assert topic.stream_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert (
        topic.publish_options().items()
        >= {"topic": "orders", "kafka.acks": "all", "kafka.retries": "3"}.items()
    )
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


def test_kafka_records_are_mapped_to_message_schema(spark):
    records_df = spark.sql("""
        SELECT X'6B' AS key, X'7B7D' AS value, 'orders' AS topic, 3 AS partition, 7L AS offset,
               TIMESTAMP '2024-03-25 12:00:00' AS timestamp, 0 AS timestampType
        """)
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_rows(messages_df) == [(7, 3, NOON, b"k", b"{}")]


def _as_float(value):
    return float(value) if isinstance(value, int) else value
