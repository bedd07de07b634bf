"""Tests for message envelope serialization and topics."""

import json

import pytest

from ledgerloom.jobs.intake import quarantine_messages
from ledgerloom.locations import RAW_TOPIC, Locations
from ledgerloom.schema import (
    FIELDS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    TRANSACTION_SCHEMA,
)
from ledgerloom.sources.messages import (
    WIRE_SCHEMA,
    decode_rows,
    decode_transactions,
    diagnose_messages,
    encode_rows,
    encode_transactions,
    payload_members,
)
from ledgerloom.sources.topics import LATEST, KafkaTopic, Subscription
from tests.building import make_envelope, history, messages, txn
from tests.comparing import assert_rows_equal

VALID_MESSAGE = make_envelope(txn())
MESSAGE_WITH_SCHEMA = json.dumps({"schema": WIRE_SCHEMA, "payload": txn()}).encode()
# Synthetic, intentionally malformed messages mapped to their expected error reasons.
MALFORMED_MESSAGES = {
    None: "EMPTY",
    b"": "EMPTY",
    b" ": "NOT_JSON",
    b"plain text": "NOT_JSON",
    b"\xff\xfe": "NOT_JSON",
    b"null": "NOT_JSON",
    b"5": "NOT_JSON",
    VALID_MESSAGE[:-1]: "NOT_JSON",
    VALID_MESSAGE[:60]: "NOT_JSON",
    VALID_MESSAGE + b" tail": "NOT_JSON",
    VALID_MESSAGE + b"," + VALID_MESSAGE: "NOT_JSON",
    b"[" + VALID_MESSAGE + b"]": "NOT_JSON",
    VALID_MESSAGE.replace(b'"', b"'"): "NOT_JSON",
    MESSAGE_WITH_SCHEMA[:-1]: "NOT_JSON",
    MESSAGE_WITH_SCHEMA.partition(b'"payload"')[0] + b"}": "NOT_JSON",
    MESSAGE_WITH_SCHEMA.partition(b'"payload"')[0] + b'"payload": 5}': "NO_PAYLOAD",
    json.dumps(txn()).encode(): "NO_PAYLOAD",
    VALID_MESSAGE.replace(b"payload", b"Payload"): "NO_PAYLOAD",
    make_envelope(None): "NO_PAYLOAD",
    make_envelope("text"): "NO_PAYLOAD",
    make_envelope([txn()]): "NO_PAYLOAD",
}
EDGE_CASE_ROWS = [
    txn(
        -(2**31),
        ' é"\\\n',
        0.1 + 0.2,
        "",
        '"amount":"NaN"',
        oldbalanceOrg=1e-300,
        oldbalanceDest=1.5e300,
    ),
    dict.fromkeys(FIELDS),
]


def test_malformed_message_has_null_fields_and_error_reason(spark):
    diagnosed_df = diagnose_messages(messages(spark, list(MALFORMED_MESSAGES))).select(
        "value", "reason", *FIELDS
    )
    assert_rows_equal(
        diagnosed_df,
        [(value, reason, *[None] * 11) for value, reason in MALFORMED_MESSAGES.items()],
    )


def test_invalid_field_is_nulled_without_affecting_other_fields(spark):
    bad_fields = [
        ("step", "13"),
        ("step", 1.5),
        ("step", 2**31),
        ("isFraud", True),
        ("amount", "n/a"),
    ]
    bad_fields += [
        ("amount", "NaN"),
        ("amount", "-Infinity"),
        ("amount", ""),
        ("amount", [1, {"a": 2}]),
    ]
    decoded_df = decode_transactions(
        messages(spark, [txn() | {name: value} for name, value in bad_fields])
    )
    assert_rows_equal(
        decoded_df, [(txn() | {name: None}).values() for name, _ in bad_fields]
    )


def test_quoted_nan_detection_uses_only_top_level_payload_fields(spark):
    nan = float("nan")
    bare = json.dumps(
        {
            "memo": {"amount": "NaN"},
            "payload": txn(amount=nan) | {"memo": {"amount": "NaN"}},
        }
    ).encode()
    quoted = json.dumps(
        {"memo": {"amount": nan}, "payload": txn(amount="NaN")}
    ).encode()
    decoded_df = decode_transactions(
        messages(spark, [bare, quoted, quoted.replace(b'"NaN"', rb'"NaN"')])
    )
    assert_rows_equal(decoded_df.select("amount"), [(nan,), (None,), (None,)])


def test_payload_members_maps_top_level_keys_to_json_type_of_last_value(spark):
    payload = rb"""{"a": 1, "a": "[1]", "b": -Infinity, "B ": true, "c": [{"d": "\"e\": 1"}], "": {}, "f": null}"""
    rows = payload_members(
        messages(
            spark,
            [b'{"payload": %s}' % payload, make_envelope({}), *MALFORMED_MESSAGES],
        )
    ).collect()
    json_types = {
        "a": "TEXT",
        "b": "NUMBER",
        "B ": "BOOLEAN",
        "c": "LIST",
        "": "OBJECT",
        "f": "JSON_NULL",
    }
    assert [row.members for row in rows] == [json_types, {}]


def test_fields_are_matched_by_exact_name_in_any_order(spark):
    reordered = {"memo": "x" * 50_000, **dict(reversed(txn(amount=7).items()))}
    wrong_case = {
        name.replace("nameOrig", "nameorig"): value
        for name, value in txn(amount=float("nan")).items()
    }
    decoded_df = decode_transactions(
        messages(spark, [json.dumps({"payload": reordered}).encode(), wrong_case])
    )
    assert_rows_equal(
        decoded_df,
        [txn(amount=7.0).values(), txn(amount=float("nan"), sender=None).values()],
    )


def test_type_prefilter_skips_only_messages_that_cannot_match(spark):
    escaped = make_envelope(txn(1, "TRANSFER")).replace(b"TRANSFER", rb"\u0054RANSFER")
    decoded_df = decode_transactions(
        messages(spark, [escaped, txn(2, "TRANSFER"), txn(3), None]), types=["TRANSFER"]
    )
    assert_rows_equal(
        decoded_df.select("step", "type"),
        [(1, "TRANSFER"), (2, "TRANSFER"), (None, None), (None, None)],
    )


def test_transactions_round_trip_through_topic(spark, at):
    txn_df = history(spark, EDGE_CASE_ROWS)
    topic = at.topic(RAW_TOPIC)
    topic.publish(encode_transactions(txn_df))
    topic.publish(encode_transactions(txn_df))
    messages_df = topic.read(spark)
    assert_rows_equal(decode_transactions(messages_df), txn_df.union(txn_df))
    assert messages_df.select(*MESSAGE_ID_COLUMNS).distinct().count() == 4
    wire_schema = json.loads(messages_df.first().value)["schema"]
    assert (wire_schema["type"], wire_schema["name"]) == ("struct", "Transaction")
    assert wire_schema["fields"][:2] == [
        {"type": "int32", "field": "step"},
        {"type": "string", "field": "type"},
    ]


def test_alerts_are_encoded_as_keyed_json_without_envelope(spark):
    encoded_df = encode_rows(history(spark, EDGE_CASE_ROWS), key="nameOrig")
    assert [
        json.loads(record.value) for record in encoded_df.collect()
    ] == EDGE_CASE_ROWS
    assert_rows_equal(
        decode_rows(encoded_df, TRANSACTION_SCHEMA),
        [(row["nameOrig"], *row.values()) for row in EDGE_CASE_ROWS],
    )


def test_every_message_is_accepted_or_quarantined_with_raw_bytes(spark, at):
    incomplete = make_envelope(txn(None, receiver=None))
    quarantine_df = quarantine_messages(
        at, messages(spark, [txn(type=""), incomplete, b"\xff\xfe"])
    )
    expected = [
        (incomplete, "INCOMPLETE", "step,nameDest"),
        (b"\xff\xfe", "NOT_JSON", None),
    ]
    assert_rows_equal(quarantine_df.drop(*MESSAGE_ID_COLUMNS), expected)
    assert_rows_equal(
        spark.read.parquet(at.path("accepted_messages")),
        [(0, 0, *txn(type="").values())],
    )


def test_kafka_options_and_message_schema(spark):
    topic = Locations(
        "/site", brokers="broker:9092", overrides={RAW_TOPIC: "payments"}
    ).topic(RAW_TOPIC)
    assert topic.read_options(
        Subscription("/checkpoint", LATEST, max_messages=500)
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "payments",
        "maxRecordsPerPartition": "1000000",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        topic.write_options().items()
        >= {"topic": "payments", "kafka.acks": "all"}.items()
    )
    kafka_df = spark.sql(
        "SELECT X'00' key, X'01' value, 3 `partition`, 7L `offset`, current_timestamp() `timestamp`"
    )
    assert (
        KafkaTopic.as_messages(kafka_df).schema.simpleString()
        == MESSAGE_SCHEMA.simpleString()
    )


def test_kafka_client_settings_are_forwarded_but_never_printed():
    # Dummy password, used only for this test.
    locations = Locations(
        "/site",
        brokers="broker:9092",
        kafka_settings={"ssl.key.password": "made-up", "acks": "1"},
    )
    topic = locations.topic(RAW_TOPIC)
    assert (
        topic.read_options()["kafka.ssl.key.password"] == "made-up"
        and topic.write_options()["kafka.acks"] == "1"
    )
    assert "made-up" not in f"{locations} {topic}"


def test_subscription_rejects_invalid_starting_offsets():
    with pytest.raises(ValueError, match="starting"):
        Subscription("/checkpoint", "yesterday")
