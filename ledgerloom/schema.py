"""Schemas and constants shared by all jobs."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# The source system's transaction record, with its original column order and names. It has no primary key and
# every field is nullable. `step` is the event time, in whole hours since the Unix epoch.
TRANSACTION_SCHEMA = (
    StructType()
    .add("step", IntegerType())
    .add("type", StringType())
    .add("amount", DoubleType())
    .add("nameOrig", StringType())
    .add("oldbalanceOrg", DoubleType())
    .add("newbalanceOrig", DoubleType())
    .add("nameDest", StringType())
    .add("oldbalanceDest", DoubleType())
    .add("newbalanceDest", DoubleType())
    .add("isFraud", IntegerType())
    .add("isFlaggedFraud", IntegerType())
)
FIELDS = tuple(TRANSACTION_SCHEMA.fieldNames())
INTEGER_FIELDS = tuple(
    field.name for field in TRANSACTION_SCHEMA if field.dataType == IntegerType()
)
MONEY_FIELDS = tuple(
    field.name for field in TRANSACTION_SCHEMA if field.dataType == DoubleType()
)

# A topic message, uniquely identified by partition and offset. `msg_time` is when it arrived at the broker.
MESSAGE_SCHEMA = (
    StructType()
    .add("msg_partition", LongType())
    .add("msg_offset", LongType())
    .add("msg_time", TimestampType())
    .add("key", BinaryType())
    .add("value", BinaryType())
)
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")

# History rows can also carry lineage columns identifying their source message or CSV export line. These make
# loads idempotent: a rerun skips the rows it has already written.
CSV_LINE_ID = "csv_line_id"
ARCHIVE_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, *(MESSAGE_SCHEMA[name] for name in MESSAGE_ID_COLUMNS)]
).add(CSV_LINE_ID, LongType())

# Values of `type` referenced by the rules. Other values occur and are treated as distinct types.
TRANSFER = "TRANSFER"
CASH_OUT = "CASH_OUT"
PAYMENT = "PAYMENT"
DEBIT = "DEBIT"

# Account ID prefix that distinguishes customers from merchants.
CUSTOMER_PREFIX = "C"
