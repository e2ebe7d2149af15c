"""Edge-case tests for column functions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tieout import MatchKeys, Settings
from tieout.functions import dates, money, text
from tieout.operators.frames import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` maps each dict key to its value."""

    def assert_mapping(expression, expected: dict, data_type: str = "string") -> None:
        input_df = create_small_df(spark, zip(expected), f"x {data_type}")
        assert [row[0] for row in input_df.select(expression).collect()] == list(
            expected.values()
        )

    return assert_mapping


def test_settlement_dates_are_parsed_strictly(check):
    valid = {
        "2019-03-05": "3/5/19",
        "2019/3/5 7:05:00": "3/5/19",
        "12-25-2019": "12/25/19",
        "03/05/99": "3/5/99",
        "2/29/00": "2/29/00",
        "1582-10-10": "10/10/82",
    }
    invalid = (
        None,
        "",
        "pending",
        "20190305",
        "2019-02-29",
        " 2019-03-05",
        "2019-03-05\n",
        "0019-03-05",
    )
    out_of_range = (
        "2019-03-05 24:00:00",
        "2019-003-05",
        "13/1/19",
        "3/5/019",
        "٢٠١٩-03-05",
    )
    formatted = dates.format_settlement_date("x", Settings().date_formats)
    check(formatted, {**valid, **dict.fromkeys((*invalid, *out_of_range))})


def test_date_formats_are_configurable(check):
    check(
        dates.format_settlement_date("x", ["dd.MM.yyyy"]),
        {"05.03.2019": "3/5/19", "05x03x2019": None},
    )
    with pytest.raises(ValueError, match="E"):
        dates.parse_settlement_date("x", ["EEE d/M/yyyy"])


def test_seconds_since_midnight(check):
    check(
        dates.seconds_since_midnight("x"),
        {
            "00:00:00": 0,
            "23:59:59": 86399,
            "24:00:00": None,
            "9:00:00": None,
            None: None,
        },
    )


def test_money_is_rounded_half_to_even(check):
    cases = {"2.345": "2.34", "2.355": "2.36", "-0.005": "0", "2.3451": "2.35"}
    check(
        money.round_money("x"),
        {Decimal(k): Decimal(v) for k, v in cases.items()},
        "decimal(18,4)",
    )


def test_to_money_uses_shortest_decimal_representation_of_floats(check):
    invalid = dict.fromkeys((float("nan"), float("-inf"), 1e13, 1e300, None))
    check(
        money.to_money(col("x")),
        {2.675: Decimal("2.68"), 0.125: Decimal("0.12"), 1e-30: 0, **invalid},
        "double",
    )


def test_impact_sign(check):
    check(
        money.impact_sign(col("x")),
        {"Debit": 1, "Credit": -1, "None": 0, "debit": None, None: None},
    )


def test_aliases(check):
    aliases = {"a.": "b", "b": "c"}
    check(
        text.alias_substring(col("x"), aliases),
        {"a. a.": "c c", "ax": "ax", None: None},
    )
    check(
        text.alias_exact(col("x"), aliases),
        {"a.": "b", "b": "c", "a. ": "a. ", None: None},
    )
    check(text.alias_exact(col("x"), {}), {"a.": "a."})


def test_suffix_counts_code_points(check):
    check(
        text.suffix_normalize("x", 3),
        {"12345": "345", "1😀é2": "😀é2", "7": "7", "": "", None: None},
    )


def test_clean_merchant_name_normalizes_only_ascii_case_and_punctuation(check):
    check(
        text.clean_merchant_name("x"),
        {"Café #12, Ltd.": "CAFé12LTD", "a\tß—b": "Aß—B", "***": ""},
    )


def test_settings_from_toml():
    settings = Settings.from_toml(
        'bank = "Z"\nbins = [1, 2]\nfile_years = false\n[matching_aliases]\n"A 1" = "A"'
    )
    assert settings == Settings(
        bank="Z", bins=(1, 2), file_years=None, matching_aliases={"A 1": "A"}
    )
    assert Settings.from_toml("[keys]\nmoment = []") == Settings(
        keys=MatchKeys(moment=())
    )
