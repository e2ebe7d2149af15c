"""Builders for small test feeds, data directories and CSV files. All cards, merchants and payments are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tieout import Feeds
from tieout.schemas import FEED, SOURCE, SOURCE_MONEY, Schema

BASE_DATE = date(2019, 3, 5)
BANK_BINS = [
    {"bin": 111111, "bank": "BankA"},
    {"bin": 111111, "bank": "BankA"},
    {"bin": 999999, "bank": "BankB"},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "array<float>": pa.list_(pa.float32()),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    SOURCE_MONEY: pa.decimal128(18, 4),
}
TABLES = {
    "network_feed": FEED["network"],
    "ledger_feed": FEED["ledger"],
    "ledger_reissues": {"row_id": "bigint", "issue_no": "int", **FEED["ledger"]},
    "bank_bins": {"bin": "bigint", "bank": "string"},
    "match_reviews": {
        "review_id": "bigint",
        "network_row_id": "bigint",
        "ledger_row_id": "bigint",
        "is_match": "boolean",
        "reviewed_at": "timestamp",
    },
    "feed_files": {
        "file_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp",
        "header_line": "string",
    },
    "feed_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "orders": {"o_orderkey": "bigint", "o_totalprice": "double"},
    "lineitem": {"l_orderkey": "bigint", "l_extendedprice": "double"},
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def settlement(
    amount: object,
    card: str | None = "0001",
    clock: str | None = "10:00:00",
    **columns: object,
) -> dict:
    """Build a network feed row, by default a BankA debit. Keyword arguments add or override columns."""
    defaults = {
        "bin": 111111,
        "program": "Alpha",
        "impact": "Debit",
        "stan": "000001",
        "caname": "SHOP",
    }
    return {
        "business_date": BASE_DATE,
        "amount": amount,
        "lastfour": card,
        "locdatetime": clock,
        **defaults,
        **columns,
    }


def posting(
    total: object,
    card: str | None = "0001",
    clock: str | None = "10:00:00",
    **columns: object,
) -> dict:
    """Build the ledger row that matches ``settlement(-total)``, using the ledger's sign convention."""
    defaults = {
        "bank": "BankA",
        "program": "Alpha",
        "stan": "000001",
        "merchant": "SHOP",
        "settlementdate": "2019-03-05",
    }
    amounts = {"total": total, "purchases": total, "refunds": 0}
    return {
        "business_date": BASE_DATE,
        "last_four": card,
        "localtransactiondate": clock,
        **amounts,
        **defaults,
        **columns,
    }


def arrow_table(rows: Iterable[dict], schema: Schema) -> pa.Table:
    """Build a table from rows in file order. By default, ``row_id`` counts from 1 and ``tranlog_id`` matches it."""
    records = []
    for position, row in enumerate(rows, 1):
        row = {
            "row_id": position,
            "tranlog_id": str(row.get("row_id", position)),
            **row,
        }
        money_columns = {
            name
            for name, dtype in schema.items()
            if dtype == SOURCE_MONEY and row.get(name) is not None
        }
        records.append(
            {
                name: (
                    Decimal(str(row[name])) if name in money_columns else row.get(name)
                )
                for name in schema
            }
        )
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, TABLES[table]))


def make_feeds(
    spark: SparkSession, network: Iterable[dict] = (), ledger: Iterable[dict] = ()
) -> Feeds:
    tables = {"network_feed": network, "ledger_feed": ledger, "bank_bins": BANK_BINS}
    return Feeds(*(make_df(spark, name, rows) for name, rows in tables.items()))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty, except ``bank_bins``, which defaults to ``BANK_BINS``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    rows_by_table = {"bank_bins": BANK_BINS, **tables}
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, ()), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def csv_line(fields: Iterable[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def csv_lines(
    side: str, rows: Iterable[dict | str], columns: Sequence[str] | None = None
) -> list[str]:
    """Return a CSV header followed by one line per row. String rows are passed through unchanged."""
    columns = columns or list(SOURCE[side])
    body = (
        (
            row
            if isinstance(row, str)
            else csv_line(row.get(name.lower()) for name in columns)
        )
        for row in rows
    )
    return [csv_line(columns), *body]


def write_landing_file(path: Path, lines: Iterable[str], line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def generate_messy_tables(seed: int, payments: int = 700) -> dict[str, list[dict]]:
    """Generate random feeds with low-cardinality columns and many deliberate edge cases and malformed values."""
    rng = random.Random(seed)

    def pick(typical_values: Sequence, edge_cases: Sequence):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    def pick_merchant() -> str | None:
        return pick(
            ["SHOP", "SHOP", "SHOP", "CAFE"],
            [None, "", "Shop #1", ' CAFÉ, "😀" ', "TWO\r\nLINES\\"],
        )

    network, ledger = [], []
    for _ in range(payments):
        txn_date = day(pick([-6, -5, -4], [-9, -1, 0, 3]))
        program = pick(["Alpha"], [None, "", "Beta V2", "Gamma Demo", ' Zü, "x" '])
        card = pick(["0042", "0042", "0007"], [None, "42"])
        stan = pick(
            [f"{rng.randrange(40):06}"], [None, "000000", "000000", "", "12345\n"]
        )
        txn_time = pick(
            ["10:00:00", "10:00:30", "10:01:00", "10:02:00"],
            [None, "10:02:01", "10:10:00", "24:00:00"],
        )
        amount = Decimal(
            pick(
                ["5", "5", "10", "5.05", "15"],
                ["0", "0.004", "2.345", "2.355", "-5", "4.95", "90"],
            )
        )
        fee = pick([None, None, 0, Decimal("1.5")], [Decimal("0.005")])
        impact = pick(["Debit", "Debit", "Debit", "Credit"], ["None", "debit", None])
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            merchant_fields = {
                "caname": pick_merchant(),
                "acquirernetworkid": pick(["AQ01", "AQ02"], [None]),
            }
            key_fields = {
                "program": program,
                "stan": stan,
                "business_date": pick([txn_date], [txn_date, txn_date + timedelta(1)]),
            }
            payment_fields = {
                "fee": fee,
                "impact": impact,
                "bin": pick([111111, 111111, 999999], [None, 5]),
            }
            network.append(
                settlement(
                    pick([amount], [amount, None]),
                    card,
                    txn_time,
                    **merchant_fields,
                    **key_fields,
                    **payment_fields,
                )
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            sign = (1 if impact == "Credit" else -1) * pick([1], [-1])
            columns = {
                "business_date": txn_date + timedelta(pick([0], [1, 2, 3, 4])),
                "program": {"Beta V2": "Beta2", "Gamma Demo": "GammaDemo"}.get(
                    program, program
                ),
                "stan": stan and pick([stan, f"99{stan}"], ["000001"]),
                "purchases": pick([sign * amount], [sign * amount, None]),
                "merchant": pick_merchant(),
                "bank": pick(["BankA", "BankA", "BankB"], [None, "banka", "", "A/B=1"]),
                "batchnumber": pick([None, 0], [0, 7]),
                "tranlog_id": pick([str(len(ledger))], [None, str(rng.randrange(30))]),
                "reversalid": pick(
                    [None, str(len(ledger) - 1)],
                    ["absent", str(rng.randrange(len(ledger) + 2))],
                ),
                "settlementdate": pick(
                    [str(txn_date), "3/5/19"],
                    [None, "2019-02-30", "03-06-2019", "2019-3-5 7:05:00"],
                ),
                "interchange": pick(["0.1265"], ["tbd", None, "0.12345", "-1"]),
                "pin_debi_assoc_fees": pick(["0.00"], ["-0.505", " 1"]),
            }
            total = sign * (amount + pick([fee or 0], [0, 1]))
            ledger.append(
                posting(
                    pick([total], [total, None]),
                    card,
                    txn_time and f"2019-03-04 {txn_time}",
                    **columns,
                )
            )

    def assign_random_row_ids(rows: list[dict]) -> list[dict]:
        ids = rng.sample(range(-50, 5 * len(rows)), len(rows))
        return [
            {**row, "row_id": row_id * 9973}
            for row, row_id in zip(rows, ids, strict=True)
        ]

    def make_reissue(
        issue_no: int, source_date: date, **overrides: object
    ) -> list[dict]:
        sampled_rows = (
            row
            for row in ledger
            if row["business_date"] == source_date and rng.random() < 0.9
        )
        return [
            {
                **row,
                "issue_no": issue_no,
                "total": pick([row["total"]], [-5]),
                **overrides,
            }
            for row in sampled_rows
        ]

    prices = [
        2.675,
        0.125,
        0.135,
        10.0,
        1e-7,
        None,
        float("nan"),
        float("inf"),
        1e13,
        9999999999999.99,
        -3.5,
    ]
    return {
        "network_feed": assign_random_row_ids(network),
        "ledger_feed": assign_random_row_ids(ledger),
        "ledger_reissues": assign_random_row_ids(
            make_reissue(1, day(-6), total=-1)
            + make_reissue(2, day(-6))
            + make_reissue(1, day(-5), batchnumber=9)
            + make_reissue(1, day(-4), business_date=day(20))
        ),
        "orders": [
            {"o_orderkey": key, "o_totalprice": rng.choice(prices)} for key in range(60)
        ],
        "lineitem": [
            {"l_orderkey": rng.randrange(10, 70), "l_extendedprice": rng.choice(prices)}
            for _ in range(90)
        ],
    }
