"""Test data builders. All accounts, people and messages are synthetic."""

import csv
import io
import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.schema import FIELDS, MESSAGE_SCHEMA, TRANSACTION_SCHEMA

FIRST_ARRIVAL_TIME = datetime(2025, 1, 1, 0, 30, tzinfo=UTC)
SCHEMAS = {
    "txn_history": to_arrow_schema(TRANSACTION_SCHEMA),
    "txn_messages": to_arrow_schema(MESSAGE_SCHEMA),
    "txn_csv_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "customer_profiles": pa.schema(
        {
            "customerId": pa.string(),
            "name": pa.string(),
            "segment": pa.string(),
            "balance": pa.float64(),
            "address": pa.struct({"city": pa.string(), "region": pa.string()}),
            "products": pa.list_(pa.string()),
        }
    ),
}


def txn(
    step=13, type="PAYMENT", amount=100.0, sender="C1", receiver="M1", **overrides
) -> dict:
    """Build a transaction with non-suspicious defaults for any unspecified fields."""
    balances = dict.fromkeys(
        ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"), 1000.0
    )
    core_fields = {
        "step": step,
        "type": type,
        "amount": amount,
        "nameOrig": sender,
        "nameDest": receiver,
    }
    fields = {**balances, "isFraud": 0, "isFlaggedFraud": 0, **core_fields, **overrides}
    return {name: fields[name] for name in FIELDS}


def make_transfer(sender, receiver, step=13, amount=100.0, **overrides) -> dict:
    return txn(step, "TRANSFER", amount, sender, receiver, **overrides)


def make_suspicious_txn(**overrides) -> dict:
    return txn(
        **{"type": "TRANSFER", "amount": 250_000.0, "newbalanceDest": 0.0, **overrides}
    )


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS["txn_history"])
    )


def make_envelope(payload: object) -> bytes:
    return json.dumps({"schema": {}, "payload": payload}).encode()


def make_message_rows(
    *daily_values: Sequence[dict | bytes | None], first_day: int = 0
) -> list[dict]:
    """Build message rows for consecutive days. Transactions are wrapped in an envelope; other values are used as is."""
    return [
        {
            "msg_partition": index % 2,
            "msg_offset": 1000 * day + index // 2,
            "msg_time": FIRST_ARRIVAL_TIME + timedelta(days=day, hours=index % 24),
            "value": make_envelope(value) if isinstance(value, dict) else value,
        }
        for day, values in enumerate(daily_values, first_day)
        for index, value in enumerate(values)
    ]


def messages(
    spark: SparkSession,
    *daily_values: Sequence[dict | bytes | None],
    first_day: int = 0,
) -> DataFrame:
    rows = make_message_rows(*daily_values, first_day=first_day)
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["txn_messages"]))


def to_csv_text(
    rows: Iterable[dict],
    header: Sequence[str] = FIELDS,
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, extrasaction="ignore", quoting=quoting, lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all four tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table: str = "txn_history") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls throughout, negative steps, unusual strings, many duplicates and one hot account key."""
    rng = random.Random(seed)
    accounts = [f"C{n}" for n in range(24)] + [
        "M1",
        "M2",
        "c1",
        " C1",
        "C1 ",
        "",
        'C,"é"',
        "C￮",
        "C\U0001f600",
    ]
    types = ["TRANSFER", "CASH_OUT"] * 4 + [
        "PAYMENT",
        "DEBIT",
        "CASH_IN",
        "REVERSAL",
        "transfer",
        "DEBIT ",
        "",
    ]
    amounts = [
        -50.0,
        0.0,
        0.25,
        19.75,
        20.0,
        120.5,
        10_000.0,
        150_000.0,
        200_000.0,
        200_000.25,
        2e6,
    ]

    def sample_account() -> str:
        return "C0" if rng.random() < 1 / 3 else rng.choice(accounts)

    def make_rows(
        count: int, steps: Sequence[int], null_rate: float = 0.05
    ) -> list[dict]:
        rows = []
        for _ in range(count):
            row = txn(
                rng.choice(steps),
                rng.choice(types),
                rng.choice(amounts),
                sample_account(),
                sample_account(),
            )
            row |= {
                name: rng.choice([0.0, 500.0, 620.5])
                for name in FIELDS
                if "balance" in name
            }
            row |= {
                "isFraud": rng.choice([0, 0, 0, 0, 1, 2]),
                "isFlaggedFraud": rng.choice([0, 0, 1]),
            }
            rows.append(
                {
                    name: None if rng.random() < null_rate else value
                    for name, value in row.items()
                }
            )
        return rows + rng.sample(rows, count // 10)

    history_steps = [
        -30,
        -13,
        -1,
        0,
        11,
        12,
        60,
        84,
        85,
        180,
        232,
        233,
        279,
        280,
        327,
        328,
        352,
        399,
        400,
    ]
    history_rows = (
        make_rows(300, history_steps)
        + [make_suspicious_txn(step=399, sender="C0")] * 110
        + [dict.fromkeys(FIELDS)] * 2
    )
    history_rows += [
        txn(None, sender="C-stepless"),
        txn(400, amount=None, sender="C-amountless"),
    ]
    malformed_values = [
        None,
        b"",
        b"junk",
        make_envelope(None),
        make_envelope(txn())[:-9],
        json.dumps(txn()).encode(),
    ]
    daily_values = [
        make_rows(30, [-40, -2, 390, 401, 407]) + malformed_values,
        make_rows(60, [380, 395, 408, 409, 431, 433])
        + rng.sample(history_rows, 5)
        + [make_suspicious_txn(step=433, receiver="C0")] * 60,
        [],
        make_rows(40, [409, 420, 434, 457, 458, 510])
        + [txn(457, "CASH_OUT", 250_000.0, "C0")] * 12,
    ]
    non_null_rows = [row for row in history_rows if None not in row.values()]
    csv_files = [
        to_csv_text(
            make_rows(60, [400, 500, 501, 600], null_rate=0)
            + rng.sample(non_null_rows, 12)
        ),
        to_csv_text(
            make_rows(10, [590], null_rate=0),
            ["memo", *reversed(FIELDS)],
            csv.QUOTE_ALL,
        )
        + "\n",
        to_csv_text([]),
        to_csv_text(make_rows(10, [700], null_rate=0), FIELDS[:-2]),
        to_csv_text(make_rows(20, [700], null_rate=0.2))
        + '1,"cut, short\n'
        + to_csv_text([]),
    ]
    return {
        "txn_history": history_rows,
        "txn_messages": make_message_rows(*daily_values),
        "txn_csv_lines": [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for file_id, text in enumerate(csv_files, 2**40)
            for line_no, line in enumerate(text.split("\n")[:-1], 1)
        ],
        "customer_profiles": [
            {
                "customerId": customer_id,
                "name": rng.choice([None, "Ada Émile", ""]),
                "segment": rng.choice([None, "Retail", "retail ", "Premium"]),
                "balance": rng.choice([None, -5.0, 70.25]),
                "address": rng.choice([None, {}, {"city": "Avon", "region": "North"}]),
                "products": rng.choice([None, [], ["card", "card", "loan"]]),
            }
            for customer_id in [*accounts[::2], "C-idle", "X-idle"]
        ],
    }
