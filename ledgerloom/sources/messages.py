"""Message serialization: a JSON schema/payload envelope for transactions, and plain JSON for alerts."""

import json
import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    get,
    get_json_object,
    inline,
    isnull,
    length,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    overlay,
    regexp_replace,
    reverse,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ledgerloom.schema import FIELDS, MONEY_FIELDS, TRANSACTION_SCHEMA

# Maps Spark types to the type names used in the payload schema that every message embeds.
WIRE_TYPES = {"int": "int32", "string": "string", "double": "double"}
WIRE_SCHEMA = {
    "type": "struct",
    "name": "Transaction",
    "fields": [
        {"type": WIRE_TYPES[field.dataType.simpleString()], "field": field.name}
        for field in TRANSACTION_SCHEMA
    ],
}
ENVELOPE_SCHEMA = StructType().add("payload", TRANSACTION_SCHEMA)

# The text before the payload in a typical message, in compact and spaced JSON. It makes up two thirds of the bytes.
COMPACT_ENVELOPE_PREFIX = (
    f'{{"schema":{json.dumps(WIRE_SCHEMA, separators=(",", ":"))},"payload":'
)
SPACED_ENVELOPE_PREFIX = f'{{"schema": {json.dumps(WIRE_SCHEMA)}, "payload":'

# Match a JSON string (plus the trailing colon if it is a key), and the non-finite numbers JSON cannot represent.
JSON_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+"\s*:)|(")(?:[^"\\]++|\\.)*+(")'
NON_FINITE_PATTERN = r"[+-]?(?:NaN|Infinity|INF)"
# A value's JSON type by its first character, after string values have been blanked. Anything else is a number.
JSON_TYPES_BY_PREFIX = {
    "": "TEXT",
    "t": "BOOLEAN",
    "f": "BOOLEAN",
    "[": "LIST",
    "{": "OBJECT",
}


def encode_transactions(df: DataFrame) -> DataFrame:
    """Serialize each transaction to a `key`/`value` record with a null key and a schema/payload envelope."""
    return _to_kafka_records(
        df, lit(None), concat(lit(COMPACT_ENVELOPE_PREFIX), _to_json(FIELDS), lit("}"))
    )


def encode_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Serialize each row to a `key`/`value` record whose value is a plain JSON object."""
    return _to_kafka_records(df, col(key) if key else lit(None), _to_json(df.columns))


def decode_rows(
    records_df: DataFrame, schema: StructType | str, key: str = "key"
) -> DataFrame:
    """Deserialize records produced by `encode_rows`. The first column is the message key, as a string."""
    return records_df.select(
        col("key").cast("string").alias(key),
        inline(array(from_json(col("value").cast("string"), schema))),
    )


def decode_transactions(
    messages_df: DataFrame, keep: Sequence[str] = (), types: Sequence[str] = ()
) -> DataFrame:
    """Decode each batch or streaming message into a row of the `keep` columns and the eleven transaction fields.

    Decoding never fails: a malformed message yields all-null fields, and a malformed field yields a single null.
    Callers that need only certain transaction types can pass `types`. Messages whose raw text rules out those
    types then skip parsing and also yield nulls.
    """
    return _parse_envelope(messages_df, types).select(*keep, *FIELDS)


def diagnose_messages(messages_df: DataFrame) -> DataFrame:
    """Return each message with its decoded fields and, if it is not a complete transaction, the failure `reason`.

    For an INCOMPLETE message, `null_fields` lists the missing fields.
    """
    null_fields = concat_ws(",", *[when(col(name).isNull(), name) for name in FIELDS])
    reason = (
        when(col("value").isNull() | (length("value") == 0), "EMPTY")
        .when(col("envelope").isNull(), "NOT_JSON")
        .when(col("envelope.payload").isNull(), "NO_PAYLOAD")
        .when(null_fields != "", "INCOMPLETE")
    )
    return _parse_envelope(messages_df).select(
        *messages_df.columns,
        *FIELDS,
        reason.alias("reason"),
        when(reason == "INCOMPLETE", null_fields).alias("null_fields"),
    )


def payload_members(messages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns and a `members` map of key to JSON type for each message with an object payload.

    The type is NUMBER, TEXT, BOOLEAN, LIST, OBJECT or JSON_NULL. For duplicate keys, the last value is used.
    """

    def infer_json_type(value: Column) -> Column:
        type_from_prefix = create_map(*map(lit, chain(*JSON_TYPES_BY_PREFIX.items())))[
            substring(value, 1, 1)
        ]
        return when(value.isNull(), "JSON_NULL").otherwise(
            coalesce(type_from_prefix, lit("NUMBER"))
        )

    blanked_json = _blank_string_values(col("text"))
    payload = from_json(blanked_json, "payload map<string, string>")["payload"]
    names, values = (reverse(extract("payload")) for extract in (map_keys, map_values))
    distinct_names = array_distinct("names")
    json_types = transform(
        distinct_names,
        lambda name: infer_json_type(col("values")[array_position("names", name) - 1]),
    )
    return (
        _parse_envelope(messages_df)
        .filter(col("envelope.payload").isNotNull())
        .select(*keep, explode(array(payload)).alias("payload"))
        .select(*keep, names.alias("names"), values.alias("values"))
        .select(*keep, map_from_arrays(distinct_names, json_types).alias("members"))
    )


def _parse_envelope(messages_df: DataFrame, types: Sequence[str] = ()) -> DataFrame:
    """Add the transaction fields and `envelope`, which is null unless the value is a single well-formed JSON object.

    On its own, `from_json` ignores trailing content and cannot distinguish malformed JSON from a missing key.
    Parsing the value as the first element of a two-element array detects both. The `explode` blocks predicate
    pushdown, which would otherwise repeat the parse once per filtered field.
    """
    json_array = concat(lit("["), "text", lit(",null]"))
    if types:
        # A matching type either appears literally in the text or is written with escape sequences.
        json_array = when(
            reduce(operator.or_, map(col("text").contains, (*types, "\\"))), json_array
        )
    items = from_json(
        json_array, ArrayType(ENVELOPE_SCHEMA), {"allowSingleQuotes": "false"}
    )
    return (
        messages_df.withColumn("text", _strip_known_schema(col("value")).cast("string"))
        .withColumn("items", explode(array(items)))
        .withColumn("envelope", when(size("items") == 2, get("items", 0)))
        .select("*", "envelope.payload.*")
        .withColumns({name: _null_if_quoted(name) for name in MONEY_FIELDS})
    )


def _null_if_quoted(name: str) -> Column:
    """Return a parsed monetary field, or null for a quoted "NaN" or "Infinity", which Spark reads as a number."""
    sanitized_json = regexp_replace(
        _blank_string_values(col("text")), NON_FINITE_PATTERN, "0"
    )
    is_quoted = get_json_object(sanitized_json, f"$.payload.{name}").eqNullSafe("")
    return when((F.abs(name) < math.inf) | isnull(name), col(name)).when(
        ~is_quoted, col(name)
    )


def _blank_string_values(text: Column) -> Column:
    """Replace every JSON string value with an empty string, so its content cannot be mistaken for another type."""
    return regexp_replace(text, JSON_STRING_PATTERN, "$1$2$3")


def _strip_known_schema(value: Column) -> Column:
    """Strip the embedded schema from a message with a known prefix, so the parser does not have to scan it."""
    stripped_values = [
        when(
            value.startswith(lit(prefix)),
            overlay(value, lit(b'{"payload":'), 1, len(prefix)),
        )
        for prefix in (
            COMPACT_ENVELOPE_PREFIX.encode(),
            SPACED_ENVELOPE_PREFIX.encode(),
        )
    ]
    return coalesce(*stripped_values, value)


def _to_json(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"})


def _to_kafka_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    return df.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value")
    )
