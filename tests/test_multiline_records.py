"""Compare multiline CSV parsing (line breaks in quoted fields) with a sequential reference parser.

The files are deliberately corrupted with stray quotes, truncated lines and invalid numbers.
"""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.builders import csv_lines, write_landing_file, posting, settlement
from tests.expected import count_rows
from tieout import Settings, reconcile_landed_files
from tieout.schemas import LEDGER_SOURCE
from tieout.sources.csv_scan import scan_payments, validate_landed_files
from tieout.sources.landing import LandingFolder

MULTILINE_SETTINGS = Settings(multiline_records=True, bins=(111111,))
COLUMNS = [
    "merchant",
    *(name for name in LEDGER_SOURCE if name not in ("merchant", "stan")),
    "stan",
]
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",\n]*+)'
RECORD_PATTERN = re.compile(",".join([FIELD_PATTERN] * len(COLUMNS)))


def parse_sequentially(lines: list[str]) -> tuple[Counter, Counter]:
    """Parse the lines in order and return the accepted and rejected records."""
    accepted, rejected, pos = Counter(), Counter(), 1
    while pos < len(lines):
        spans = (
            (n, "\n".join(lines[pos : pos + n]).removesuffix("\r"))
            for n in range(1, len(lines) - pos + 1)
        )
        line_count, text = next(
            (span for span in spans if RECORD_PATTERN.fullmatch(span[1])),
            (1, lines[pos].removesuffix("\r")),
        )
        if record := RECORD_PATTERN.fullmatch(text):
            values = (
                field[1:-1].replace('""', '"') if field.startswith('"') else field
                for field in record.groups()
            )
            row = dict(zip(COLUMNS, values, strict=True))
            if row["total"] == "x":
                rejected[pos + 1, "bad_number", text] += 1
            else:
                accepted[
                    len(accepted) + 1,
                    line_count,
                    row["merchant"] or None,
                    row["stan"] or None,
                ] += 1
        elif text:
            rejected[pos + 1, "bad_shape", text] += 1
        pos += line_count
    return accepted, rejected


def test_corrupt_file_matches_sequential_parser_across_splits_and_parts(
    spark, tmp_path, set_conf, either_route
):
    set_conf("spark.sql.files.maxPartitionBytes", 4000)
    rng = random.Random(1)
    header, valid_line = csv_lines("ledger", [posting(1)], COLUMNS)
    field_values = [
        "A",
        "A",
        'say "hi"',
        "two\nlines",
        "\n\n",
        'a,\r\n"b"\n',
        f"\n{valid_line}\n",
    ]
    totals = rng.choices([1, 1, 1, "x"], k=120)
    rows = [
        posting(total, merchant=rng.choice(field_values), stan=rng.choice(field_values))
        for total in totals
    ]
    # Each of these lines could either end or start a multiline record.
    ambiguous_lines = [
        "," * (len(COLUMNS) - 1) + '"',
        '"' + "," * (len(COLUMNS) - 1),
        "," * 10 + '"' + "," * 10,
    ]
    rows += [
        *ambiguous_lines,
        "\n".join([ambiguous_lines[2]] * 5),
        '"',
        'a"b',
        "",
        valid_line[:30],
    ] * 6
    rng.shuffle(rows)
    body = "\n".join(
        line + rng.choice(["", "\r"]) for line in csv_lines("ledger", rows, COLUMNS)[1:]
    )
    lines = [header, *body.split("\n")]
    for part, start in enumerate(range(0, len(lines), 37)):
        write_landing_file(
            tmp_path / "in" / "2019_03_05_pin_detail.csv" / f"part-{part}",
            lines[start : start + 37],
        )

    accepted, rejected = parse_sequentially(lines)
    payments_df = scan_payments(
        LandingFolder(spark, str(tmp_path / "in"), MULTILINE_SETTINGS),
        str(tmp_path / "quarantine"),
    )
    assert (
        count_rows(payments_df, "row_no", "line_count", "merchant", "stan") == accepted
    )
    assert (
        count_rows(
            spark.read.parquet(f"{tmp_path}/quarantine/ledger"),
            "line_no",
            "reason",
            "line_text",
        )
        == rejected
    )


def test_multiline_payment_is_reconciled_when_enabled(spark, tmp_path):
    multiline_row = settlement(5, castreet="1 Main St,\nFloor 2")
    write_landing_file(
        tmp_path / "in" / "D190305.settlement.csv",
        csv_lines("network", [multiline_row]),
    )
    write_landing_file(
        tmp_path / "in" / "2019_03_05_pin_detail.csv",
        csv_lines("ledger", [posting(-5)]),
    )
    result_df = reconcile_landed_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), settings=MULTILINE_SETTINGS
    )
    assert count_rows(result_df, "overpost_rows", "total_difference") == {(0, 0): 1}
    for settings, accepted_lines in ((MULTILINE_SETTINGS, 2), (Settings(), 0)):
        landing = LandingFolder(spark, str(tmp_path / "in"), settings)
        counts_df = validate_landed_files(landing, str(tmp_path / "quarantine"))
        assert count_rows(
            counts_df.filter("side = 'network'"), "line_count", "accepted_lines"
        ) == {(2, accepted_lines): 1}
