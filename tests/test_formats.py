"""Tests for multi-format date parsing and column format drift detection."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import BASE_DATE, day, make_df, make_feeds, posting, settlement
from tests.expected import count_rows
from tieout import Settings, reconcile
from tieout.analytics.formats import detect_format_drift, parse_ledger_timestamps


def test_parses_supported_timestamp_formats(spark):
    dates = (
        "2019-3-5",
        "20190305",
        "03/05/19",
        "3-5-2019",
        "5-MAR-19",
        " 05 march 2019 ",
        "Mar 5 19",
        "March 5, 2019",
    )
    times = {
        "": None,
        " 7:05": "07:05:00.000000",
        "T23:59:58": "23:59:58.000000",
        "t0:00:00.123456789": "00:00:00.123456",
        " 12:30 AM": "00:30:00.000000",
        " 12:30:01.5 pm": "12:30:01.500000",
        "T01:30 PM": "13:30:00.000000",
    }
    expected = {
        text.rstrip() + time: (BASE_DATE, parsed)
        for text in dates
        for time, parsed in times.items()
    }
    expected |= {
        "1000/1/1 ": (date(1000, 1, 1), None),
        "29 feb 00": (date(2000, 2, 29), None),
    }
    bad_dates = (None, "", "2019-02-29", "13/1/19", "0999/1/1", "3/5/019")
    bad_dates += ("5 Sept 19", "5/Mar 19", "3/5/19\n", "٣/5/19")
    bad_times = ("24:00", "0:30 AM", "13:00 PM", "7:60", "7:5", "7:05PM", " 7:05")
    bad_times += ("7:05.1", "7:05:00.", "7:05:00.0123456789")
    expected |= dict.fromkeys(
        (*bad_dates, "10:00:00", *(f"3/5/19 {time}" for time in bad_times)),
        (None, None),
    )

    parsed = parse_ledger_timestamps(
        make_df(
            spark, "ledger_feed", [posting(1, tranlogdate=text) for text in expected]
        )
    )
    assert parsed.count() == 3 * len(expected)
    actual = parsed.filter("field = 'tranlogdate'").orderBy("row_id").collect()
    assert {
        text: (row.parsed_date, row.parsed_time)
        for text, row in zip(expected, actual, strict=True)
    } == expected


@pytest.mark.parametrize(
    "formats", [("any",), ("d-MMM-yyyy", "yyyy-MM-dd'T'h:mm:ss.SSS a")]
)
def test_reports_use_configured_date_formats(spark, formats):
    texts = ("5-Mar-2019", "2019-03-05T1:02:03.45 PM", "junk")
    ledger = [
        posting(-1, str(index), settlementdate=text) for index, text in enumerate(texts)
    ]
    overposts = reconcile(
        make_feeds(spark, [], ledger), Settings(date_formats=formats)
    ).overposts
    assert count_rows(overposts, "settlementdate") == {("3/5/19",): 2, (None,): 1}


def test_format_drift(spark):
    stans = {
        0: ["123", "456", "Ab-1"],
        1: ["000", "111", "222", "333", "x-7", "yz-8"],
        5: ["789", None, "é 1", "é 2", None],
    }
    network = [
        settlement(1, stan=stan, business_date=day(n))
        for n, day_stans in stans.items()
        for stan in day_stans
    ]
    profiles = detect_format_drift(
        make_feeds(spark, network, [posting(1, business_date=day(1))])
    )
    assert count_rows(profiles, "side") == {("network",): 3 * 27, ("ledger",): 17}
    assert sorted(count_rows(profiles.filter("column_name = 'stan'"))) == [
        ("ledger", day(1), "stan", 1, 0, 1, "999999", None, None),
        ("network", day(0), "stan", 3, 0, 2, "999", None, None),
        ("network", day(1), "stan", 6, 0, 2, "999", 0, 0.0),
        ("network", day(5), "stan", 5, 2, 3, None, 4, pytest.approx(0.8)),
    ]
