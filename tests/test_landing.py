"""Tests for discovering and reading landed CSV files. Malformed lines and headers are intentional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    BASE_DATE,
    csv_lines,
    day,
    write_landing_file,
    make_feeds,
    posting,
    settlement,
)
from tests.expected import count_rows
from tieout import FeedError, Settings, read_feeds
from tieout.clearing.queries import group_exception_cases
from tieout.schemas import LEDGER_SOURCE, NETWORK_SOURCE
from tieout.sources.csv_scan import (
    scan_business_date,
    scan_ledger_csv,
    scan_network_csv,
    validate_landed_files,
)
from tieout.sources.history import FeedHistory
from tieout.sources.landing import LandingFolder
from tieout.sources.layout import parse_file_name


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("a/b/D190305.settlement.csv", ("network", BASE_DATE)),
        ("2019_03_05_pin_detail.csv", ("ledger", BASE_DATE)),
        ("d190305.settlement.csv", None),
        ("D190229.settlement.csv", None),
        ("D200305.settlement.csv", ("network", date(2020, 3, 5))),
        ("D190305.settlement.csv.bak", None),
        ("2019_3_5_pin_detail.csv", None),
        ("Copy of 2019_03_05_pin_detail.csv", None),
    ],
)
def test_parse_file_name(path, expected):
    assert parse_file_name(path, Settings()) == expected


def test_file_name_patterns_are_configurable():
    settings = Settings(network_file_name="net-%Y%m%d.txt", file_years=(2024,))
    assert parse_file_name("net-20230228.txt", settings) is None
    assert parse_file_name("net-20240229.txt", settings) == (
        "network",
        date(2024, 2, 29),
    )


def test_header_aliases_are_configurable(spark, tmp_path):
    header = ["Trace No" if name == "stan" else name for name in NETWORK_SOURCE]
    write_landing_file(
        tmp_path / "D190305.settlement.csv", csv_lines("network", [], header)
    )
    assert LandingFolder(spark, str(tmp_path)).files[0].missing_columns == ["stan"]
    assert (
        LandingFolder(
            spark, str(tmp_path), Settings(header_aliases={"trace no": "stan"})
        )
        .files[0]
        .header_ok
    )


def test_reports_missing_and_duplicate_files(spark, tmp_path):
    for folder in ("first", "_again [2]"):
        write_landing_file(
            tmp_path / folder / "D190305.settlement.csv", csv_lines("network", [])
        )
    write_landing_file(
        tmp_path / "_late 100% é*" / "2019_03_07_pin_detail.csv",
        ["wrong,header", "a,b", ""],
    )
    write_landing_file(tmp_path / "D190307.settlement.csv", [])
    landing = LandingFolder(spark, str(tmp_path))

    assert set(count_rows(scan_business_date(landing))) == {
        ("network", day(0), "ambiguous", 2, None, None),
        ("ledger", day(0), "missing", 0, None, None),
        ("network", day(1), "missing", 0, None, None),
        ("ledger", day(1), "missing", 0, None, None),
        ("network", day(2), "ok", 1, "D190307.settlement.csv", 0),
        ("ledger", day(2), "ok", 1, "_late 100% é*/2019_03_07_pin_detail.csv", 2),
    }
    expected_errors = {
        ("network", day(0)): "more than once: .*, first/D190305",
        ("ledger", day(1)): "No ledger file 2019_03_06_pin_detail.csv",
        ("ledger", day(2)): "header .* lacks",
    }
    for delivery_key, error_pattern in expected_errors.items():
        with pytest.raises(FeedError, match=error_pattern):
            assert landing.delivery(*delivery_key).file


def test_opens_only_files_in_date_range(spark, tmp_path):
    for day_of_month in (5, 7, 9):
        write_landing_file(tmp_path / f"D19030{day_of_month}.settlement.csv", [])
    landing = LandingFolder(spark, str(tmp_path), first_day=day(1))
    assert [file.business_date for file in landing.files] == [day(2), day(4)]
    assert landing.calendar() == [day(offset) for offset in range(1, 5)]
    assert LandingFolder(spark, str(tmp_path), last_day=day(-3)).calendar() == [day(-3)]


def test_parses_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    columns = [*(name.upper() for name in reversed(NETWORK_SOURCE)), "extra"]
    base_line = csv_lines("network", [settlement("1")], columns)[1]
    valid_records = [
        settlement(
            "1.00005", card="0007", bin="7.0", impact="None", caname=' A, "B" \\ é '
        ),
        settlement(
            "-0.000050000000000000000000000000000000000000001", caname="x," * 100_000
        ),
        base_line.replace("SHOP", '""'),
        base_line.replace("SHOP", "A\rB"),
    ]
    bad_shape = [
        base_line + ",",
        base_line[:20],
        *(base_line.replace("SHOP", name) for name in ('S"P', '"S"P', '"SP', ' "S"')),
    ]
    bad_number = csv_lines(
        "network",
        [
            *map(settlement, ("$5", "1e3", " 5", "5.", "1" * 14)),
            settlement(1, bin="7.5"),
        ],
        columns,
    )
    lines = csv_lines("network", [*bad_shape, "", *valid_records, *bad_number], columns)
    write_landing_file(tmp_path / "in" / "D190305.settlement.csv", lines)

    network_df = scan_network_csv(
        LandingFolder(spark, str(tmp_path / "in")), str(tmp_path / "quarantine")
    )
    assert sorted(
        count_rows(
            network_df, "row_no", "bin", "lastfour", "amount", "impact", "caname"
        )
    ) == [
        (1, 7, "0007", Decimal("1.0001"), "None", ' A, "B" \\ é '),
        (2, 111111, "0001", Decimal("-0.0001"), "Debit", "x," * 100_000),
        (3, 111111, "0001", 1, "Debit", None),
        (4, 111111, "0001", 1, "Debit", "A\rB"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "network"))
    assert count_rows(quarantined_df, "line_no", "reason", "line_text") == {
        (lines.index(line, 1) + 1, reason, line): 1
        for reason, rejected_lines in (
            ("bad_shape", bad_shape),
            ("bad_number", bad_number),
        )
        for line in rejected_lines
    }


@pytest.mark.parametrize(
    "plan", ["usual", "without generated code", "without broadcasts"]
)
def test_preserves_row_order_across_splits_part_files_and_crlf(
    spark, tmp_path, set_conf, monkeypatch, plan
):
    if plan == "without generated code":
        set_conf("spark.sql.codegen.wholeStage", "false")
    if plan == "without broadcasts":
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr("tieout.operators.frames._BROADCAST_BYTES", 0)
        monkeypatch.setattr("tieout.sources.csv_scan.BROADCAST_ROWS", 1)
    set_conf("spark.sql.files.maxPartitionBytes", 5000)
    postings = [
        posting("#ERR" if number % 7 == 0 else number, interchange=number)
        for number in range(1, 601)
    ]
    header, *lines = csv_lines("ledger", postings, ["", *LEDGER_SOURCE])
    write_landing_file(
        tmp_path / "in" / "2019_03_05_pin_detail.csv",
        ["\ufeff" + header, *lines],
        "\r\n",
    )
    for part in range(12):
        part_lines = lines[50 * part : 50 * part + 50]
        write_landing_file(
            tmp_path / "in" / "2019_03_06_pin_detail.csv" / f"part-{part}",
            part_lines if part else [header, *part_lines],
        )

    ledger_df = scan_ledger_csv(
        LandingFolder(spark, str(tmp_path / "in")), str(tmp_path / "quarantine")
    )
    valid_numbers = [number for number in range(1, 601) if number % 7]
    assert count_rows(ledger_df, "business_date", "row_no", "total", "interchange") == {
        (business_date, row_no, number, str(number)): 1
        for business_date in (day(0), day(1))
        for row_no, number in enumerate(valid_numbers, 1)
    }


def test_validation_accounts_for_every_line(spark, tmp_path):
    incomplete_header = [
        name for name in LEDGER_SOURCE if name not in ("total", "bank")
    ]
    lines_by_day = {
        5: csv_lines("ledger", [posting(1), posting(1), "", "cut", posting("x")]),
        6: csv_lines("ledger", [posting(1)], incomplete_header),
        7: csv_lines("ledger", [], [*LEDGER_SOURCE, "Stan"]),
        8: csv_lines("ledger", []),
    }
    for day_of_month, lines in lines_by_day.items():
        write_landing_file(
            tmp_path / "in" / f"2019_03_0{day_of_month}_pin_detail.csv", lines
        )
    validation_df = validate_landed_files(
        LandingFolder(spark, str(tmp_path / "in")), str(tmp_path / "quarantine")
    )
    assert sorted(count_rows(validation_df.drop("file_path", "side"))) == [
        (day(0), True, "", 5, 1, 1, 1, 2),
        (day(1), False, "bank,total", 1, None, None, None, None),
        (day(2), False, "", 0, None, None, None, None),
        (day(3), True, "", 0, 0, 0, 0, 0),
    ]


def test_history_load_is_idempotent_and_skips_invalid_files(spark, tmp_path):
    history = FeedHistory(spark, str(tmp_path / "history"))
    history.store(
        make_feeds(
            spark,
            [settlement(1, business_date=day(offset)) for offset in range(3)],
            [posting(-1)],
        )
    )
    write_landing_file(
        tmp_path / "in" / "D190305.settlement.csv",
        csv_lines("network", [settlement(5), settlement(None)]),
    )
    write_landing_file(
        tmp_path / "in" / "D190306.settlement.csv", csv_lines("network", [])
    )
    write_landing_file(tmp_path / "in" / "D190307.settlement.csv", ["wrong,header"])
    write_landing_file(
        tmp_path / "in" / "2019_03_09_pin_detail.csv",
        csv_lines("ledger", [posting(-2)] * 2),
    )

    for _ in range(2):
        skipped = history.load(LandingFolder(spark, str(tmp_path / "in")))
        assert [(delivery.business_date, delivery.fault) for delivery in skipped] == [
            (day(2), "bad_header")
        ]
        assert set(count_rows(history.inventory())) == {
            ("network", day(0), "landed", 2, 5),
            ("network", day(2), "history", 1, 1),
            ("ledger", day(0), "history", 1, -1),
            ("ledger", day(4), "landed", 2, -4),
        }
    assert read_feeds(spark, str(tmp_path / "history")).days() == [
        day(0),
        day(2),
        day(4),
    ]


def test_rows_from_different_days_get_distinct_ids_and_cases(spark, tmp_path):
    for day_of_month in (5, 6):
        write_landing_file(
            tmp_path / "in" / f"D19030{day_of_month}.settlement.csv",
            csv_lines("network", [settlement(1, f"000{day_of_month}")]),
        )
    write_landing_file(
        tmp_path / "in" / "2019_03_05_pin_detail.csv", csv_lines("ledger", [])
    )
    FeedHistory(spark, str(tmp_path / "history")).load(
        LandingFolder(spark, str(tmp_path / "in"))
    )
    cases_df = group_exception_cases(spark, str(tmp_path / "history"))
    assert count_rows(cases_df, "row_id", "case_rows") == {
        (20190305_00000000001, 1): 1,
        (20190306_00000000001, 1): 1,
    }
