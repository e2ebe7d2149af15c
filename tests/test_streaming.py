"""Streaming jobs across restarts, late rows and repeated batches."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import (
    BANK_BINS,
    BASE_DATE,
    TABLES,
    arrow_table,
    csv_lines,
    day,
    make_df,
    write_landing_file,
    make_feeds,
    posting,
    settlement,
    generate_messy_tables,
)
from tests.expected import count_rows
from tieout import Feeds, cli, reconcile
from tieout.operators.cascade import (
    match_cascade,
    prefilter_uncleared_rows,
    trace_cascade,
)
from tieout.schemas import LEDGER_SOURCE, REPORTS, to_ddl
from tieout.sources.csv_scan import scan_ledger_csv
from tieout.sources.landing import LandingFolder
from tieout.sources.tables import read_normalized
from tieout.streaming.drawdown import LiveDrawdown
from tieout.streaming.duplicates import DuplicateAlerts
from tieout.streaming.job import StreamJob
from tieout.streaming.load_files import LineLoader
from tieout.streaming.open_keys import OpenKeys
from tieout.streaming.reports import LiveReports
from tieout.streaming.tables import FoldedTable
from tieout.streaming.unposted import UnpostedAlerts

STREAM_SCHEMAS = {
    "network": TABLES["network_feed"],
    "ledger": TABLES["ledger_feed"],
    "lines": TABLES["feed_lines"],
    "completed": {"business_date": "date"},
}


class Inbox:
    """One folder per stream. Row ids go on counting from one arrival to the next."""

    def __init__(self, spark: SparkSession, root: Path):
        self._spark = spark
        self._root = root
        self._ids = count(1)
        for name in STREAM_SCHEMAS:
            (root / name).mkdir(parents=True)

    def arrive(self, **rows_by_stream: list[dict]) -> None:
        for name, rows in rows_by_stream.items():
            numbered = [{"row_id": next(self._ids), **row} for row in rows]
            pq.write_table(
                arrow_table(numbered, STREAM_SCHEMAS[name]),
                self._root / name / str(numbered[0]["row_id"]),
            )

    def stream(self, name: str) -> DataFrame:
        return self._spark.readStream.schema(to_ddl(STREAM_SCHEMAS[name])).parquet(
            str(self._root / name)
        )

    def feeds(self) -> Feeds:
        return Feeds(
            self.stream("network"),
            self.stream("ledger"),
            make_df(self._spark, "bank_bins", BANK_BINS),
        )


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def crash_and_restart(monkeypatch) -> Callable:
    """Let a job write a batch in full and die before Spark records it, then run the job again."""
    each_batch = StreamJob._each_batch

    def dying(job, stream, handle, *args):
        def handle_and_die(batch, batch_id):
            handle(batch, batch_id)
            raise OSError("power cut")

        return each_batch(job, stream, handle_and_die, *args)

    def run(job: StreamJob, *inputs: object) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(StreamJob, "_each_batch", dying)
            job.start(*inputs).awaitTermination()
        job.start(*inputs).awaitTermination()

    return run


def test_lines_are_loaded_exactly_once(spark, inbox, root, crash_and_restart):
    header, good, bad = csv_lines("ledger", [posting(-2), posting("#ERR")])
    paths = (
        "in/2019_03_05_pin_detail.csv",
        "in/2019_03_05_pin_detail.csv.bak",
        "in/D190305.settlement.csv",
    )
    listing = [
        {"file_id": file_id, "file_path": path, "header_line": header}
        for file_id, path in enumerate(paths)
    ]
    files = make_df(spark, "feed_files", listing)
    job = LineLoader(spark, root)

    inbox.arrive(
        lines=[
            {"file_id": file_id, "line_id": file_id, "line_text": good}
            for file_id in range(4)
        ]
    )
    job.start(inbox.stream("lines"), files).awaitTermination()
    inbox.arrive(
        lines=[
            {"file_id": 0, "line_id": 9 + n, "line_text": text}
            for n, text in enumerate((good, bad, ""))
        ]
    )
    crash_and_restart(job, inbox.stream("lines"), files)

    assert count_rows(job.progress()) == {(paths[0], "ledger", BASE_DATE, 2, 1, -4): 1}
    assert count_rows(job.quarantine.read(), "reason", "line_text") == {
        ("bad_number", bad): 1
    }


def test_a_file_that_lands_while_the_loader_runs_is_loaded(spark, inbox, root):
    header, line = csv_lines("ledger", [posting(-2)])
    listing = [
        {"file_id": 0, "file_path": "2019_03_04_pin_detail.csv", "header_line": None}
    ]
    job = LineLoader(spark, root, interval="100 milliseconds")
    running = job.start(
        inbox.stream("lines"), lambda: make_df(spark, "feed_files", listing)
    )
    try:
        for file_id in (5, 6):
            name = f"2019_03_0{file_id}_pin_detail.csv"
            listing.append(
                {"file_id": file_id, "file_path": name, "header_line": header}
            )
            inbox.arrive(
                lines=[
                    {"file_id": of_file, "line_id": 1, "line_text": line}
                    for of_file in (0, file_id)
                ]
            )
            running.processAllAvailable()
    finally:
        running.stop()
    assert count_rows(job.progress(), "business_date", "accepted_lines") == {
        (day(0), 1): 1,
        (day(1), 1): 1,
    }


def test_stream_and_batch_agree_on_a_byte_order_mark_and_windows_line_ends(
    spark, inbox, root, tmp_path
):
    name = "2019_03_05_pin_detail.csv"
    columns = sorted(LEDGER_SOURCE)
    header, *lines = (
        f"{line}\r"
        for line in csv_lines("ledger", [posting(-2), posting(-3), ""], columns)
    )
    write_landing_file(tmp_path / "in" / name, ["\ufeff" + header, *lines])
    inbox.arrive(
        lines=[
            {"file_id": 0, "line_id": n, "line_text": line}
            for n, line in enumerate(lines)
        ]
    )
    files = make_df(
        spark,
        "feed_files",
        [{"file_id": 0, "file_path": name, "header_line": "\ufeff" + header}],
    )
    job = LineLoader(spark, root)
    job.start(inbox.stream("lines"), files).awaitTermination()

    in_batch = scan_ledger_csv(
        LandingFolder(spark, str(tmp_path / "in")), str(tmp_path / "quarantine")
    )
    assert count_rows(job.feed("ledger").read(), *columns) == count_rows(
        in_batch, *columns
    )
    assert count_rows(
        job.progress(), "accepted_lines", "rejected_lines", "amount_sum"
    ) == {(2, 0, -5): 1}


def test_a_late_posting_clears_its_day_and_no_other(
    spark, inbox, root, crash_and_restart
):
    job = LiveReports(spark, root)
    inbox.arrive(network=[settlement(5), settlement(7, business_date=day(1))])
    job.start(inbox.feeds()).awaitTermination()
    assert count_rows(job.reports.read("network_only"), "network_total") == {
        (5,): 1,
        (7,): 1,
    }
    other_day = set(Path(root).glob(f"reports/*/business_date={day(1)}/*"))

    inbox.arrive(ledger=[posting(-5)])
    crash_and_restart(job, inbox.feeds())
    assert count_rows(job.reports.recount(), "business_date", "total_difference") == {
        (day(0), 0): 1,
        (day(1), 7): 1,
    }
    assert set(Path(root).glob(f"reports/*/business_date={day(1)}/*")) == other_day


def test_drawdown_rounds_the_full_sums(spark, inbox, root, crash_and_restart):
    job = LiveDrawdown(spark, root)
    inbox.arrive(
        network=[
            settlement("0.125"),
            settlement(3, program="Other"),
            settlement(9, bin=999999),
        ]
    )
    job.start(inbox.feeds()).awaitTermination()
    inbox.arrive(network=[settlement("0.125")], ledger=[posting(-1), posting(None)])
    crash_and_restart(job, inbox.feeds())
    assert count_rows(job.table.read()) == {
        (BASE_DATE, "Alpha", 2, 2, 0.25, -1, -0.75): 1,
        (BASE_DATE, "Other", 1, 0, 3, 0, 3): 1,
    }


def test_a_key_leaves_when_it_balances_and_may_return(
    spark, inbox, root, crash_and_restart
):
    job = OpenKeys(spark, root)
    inbox.arrive(network=[settlement(5), settlement(8, card=None)])
    job.start(inbox.feeds()).awaitTermination()
    inbox.arrive(ledger=[posting(-5, business_date=day(9)), posting(-1, card=None)])
    crash_and_restart(job, inbox.feeds())
    assert count_rows(job.read(), "last_four", "net") == {(None, 7): 1}

    inbox.arrive(ledger=[posting(-5, business_date=day(-30))])
    job.start(inbox.feeds()).awaitTermination()
    assert count_rows(job.read(), "last_four", "net") == {(None, 7): 1, ("0001", -5): 1}


def test_a_repeated_batch_raises_no_false_duplicate(
    spark, inbox, root, crash_and_restart
):
    job = DuplicateAlerts(spark, root)
    inbox.arrive(ledger=[posting(-5, card=None), posting(-5, card=None), posting(-6)])
    crash_and_restart(job, inbox.stream("ledger"))
    inbox.arrive(ledger=[posting(-5, card=None), posting(-6, business_date=day(1))])
    job.start(inbox.stream("ledger")).awaitTermination()
    assert count_rows(
        job.table.read(), "first_row_id", "last_row_id", "copies", "excess"
    ) == {(1, 4, 3, 10): 1}


def test_a_small_batch_leaves_a_large_history_alone(spark, inbox, root, monkeypatch):
    history = range(3000)
    inbox.arrive(
        network=[settlement(5, str(n)) for n in history],
        ledger=[posting(-5, str(n)) for n in history[:2000]],
    )
    keys, reports, alerts = (
        job(spark, f"{root}/{job.__name__}")
        for job in (OpenKeys, LiveReports, DuplicateAlerts)
    )

    def stored_after_a_run() -> dict[Path, int]:
        for run in (
            keys.start(inbox.feeds()),
            reports.start(inbox.feeds()),
            alerts.start(inbox.stream("ledger")),
        ):
            run.awaitTermination()
        files = (
            file
            for name in ("open_keys", "rows", "counts")
            for file in Path(root).glob(f"*/{name}/**/part-*")
        )
        return {file: pq.read_metadata(file).num_rows for file in files}

    before = stored_after_a_run()
    monkeypatch.setattr(
        "tieout.streaming.reports.trace_cascade", netting := Mock(wraps=trace_cascade)
    )
    inbox.arrive(ledger=[posting(-5, "7"), posting(-5, "2500")])
    after = stored_after_a_run()

    assert (
        before.keys() <= after.keys()
        and sum(after.values()) - sum(before.values()) == 3 * 2
    )
    assert netting.call_args.args[0].count() == 5
    assert count_rows(keys.read(), "net") == {(5,): 999, (-5,): 1}
    assert count_rows(
        reports.reports.recount(), "network_only_rows", "overpost_rows"
    ) == {(999, 1): 1}
    assert count_rows(alerts.table.read(), "last_four", "copies") == {("7", 2): 1}


def test_a_large_batch_shuffles_no_payment_that_balances(
    spark, inbox, root, crash_and_restart, monkeypatch
):
    job = LiveReports(spark, root)
    cards = [str(n) for n in range(300)]
    with monkeypatch.context() as patch:
        patch.setattr("tieout.operators.frames._BROADCAST_BYTES", 0)
        patch.setattr(
            "tieout.streaming.reports.trace_cascade",
            netting := Mock(wraps=trace_cascade),
        )
        inbox.arrive(
            network=[
                *(settlement(5, card) for card in (*cards, None)),
                settlement(7, business_date=day(1)),
            ]
        )
        job.start(inbox.feeds()).awaitTermination()
        inbox.arrive(
            ledger=[
                *(posting(-5, card) for card in (*cards, "7")),
                posting(-7, business_date=day(1)),
            ]
        )
        crash_and_restart(job, inbox.feeds())

    counts = ("business_date", "network_only_rows", "overpost_rows")
    assert count_rows(netting.call_args.args[0], "last_four") == {(None,): 1, ("7",): 3}
    assert count_rows(job.reports.recount(), *counts) == {
        (day(0), 1, 1): 1,
        (day(1), 0, 0): 1,
    }

    inbox.arrive(ledger=[posting(-5, None)])
    job.start(inbox.feeds()).awaitTermination()
    assert count_rows(job.reports.recount(), *counts) == {
        (day(0), 0, 1): 1,
        (day(1), 0, 0): 1,
    }


@pytest.fixture
def large_batches(monkeypatch) -> None:
    """Treat every batch as too large to broadcast."""
    monkeypatch.setattr("tieout.streaming.reports.BROADCAST_ROWS", 0)


def test_a_large_batch_reads_its_days_rows_twice_and_no_survivor_back(
    spark, inbox, root, large_batches, monkeypatch
):
    frame_type, tables_read = type(spark.range(0)), []

    def noting_tables(action: Callable) -> Callable:
        def run(rows: DataFrame):
            tables_read.extend(
                {
                    file.partition(f"{root}/")[2].partition("/")[0]
                    for file in rows.inputFiles()
                }
            )
            return action(rows)

        return run

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(frame_type, name, noting_tables(getattr(frame_type, name)))
    monkeypatch.setattr(
        frame_type, "write", property(noting_tables(frame_type.write.fget))
    )
    inbox.arrive(network=[settlement(5), settlement(7, "0002")], ledger=[posting(-5)])
    LiveReports(spark, root).start(inbox.feeds()).awaitTermination()
    assert sorted(filter(None, tables_read)) == ["program_sums", "rows", "rows"]


def test_a_large_batch_spreads_out_a_hot_payment_even_if_it_balances(
    spark, inbox, root, large_batches, hot_groups, monkeypatch
):
    monkeypatch.setattr("tieout.operators.cascade.screen", lambda rows, *_: rows)
    monkeypatch.setattr(
        "tieout.streaming.reports.trace_cascade", netting := Mock(wraps=trace_cascade)
    )
    inbox.arrive(
        network=[*[settlement(5)] * 3, settlement(7, "0002")], ledger=[posting(-5)] * 3
    )
    LiveReports(spark, root).start(inbox.feeds()).awaitTermination()
    rows, _, by_payment = netting.call_args.args
    assert count_rows(by_payment.split(rows)[1], "last_four") == {("0001",): 6}


def test_large_batches_of_odd_and_repeated_rows_give_the_reports_of_one_run(
    spark, inbox, root, large_batches
):
    job = LiveReports(spark, root)
    tables = generate_messy_tables(seed=3, payments=200)
    network = tables["network_feed"]
    ledger = tables["ledger_feed"]
    for arrival in ({"network": network, "ledger": ledger}, {"ledger": ledger[1::7]}):
        inbox.arrive(**arrival)
        job.start(inbox.feeds()).awaitTermination()

    whole = reconcile(make_feeds(spark, network, ledger + ledger[1::7]))
    for name, columns in REPORTS.items():
        assert count_rows(job.reports.read(name), *columns) == count_rows(
            getattr(whole, name), *columns
        )


@pytest.mark.parametrize("most_blocks", [2, 1000])
def test_screening_changes_no_survivor_however_full_the_filter(
    spark, tangled_dir, monkeypatch, most_blocks
):
    monkeypatch.setattr("tieout.operators.bloom._BROADCAST_BLOCKS", most_blocks)
    rows = read_normalized(spark, tangled_dir)
    assert count_rows(match_cascade(prefilter_uncleared_rows(rows))) == count_rows(
        match_cascade(rows)
    )


def test_a_folded_table_compacts_its_runs_and_ignores_a_repeated_batch(spark, tmp_path):
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sum("value").alias("value"))

    table = FoldedTable(
        spark, str(tmp_path), {"key": "bigint", "value": "bigint"}, fold
    )
    sizes = (100, 10, 1, 0, 1, 5, 60, 2)
    for batch_id, size in enumerate(sizes):
        for _ in range(2):
            table.add(
                spark.range(size).selectExpr("id AS key", "1L AS value"), batch_id
            )
    assert dict(table.read().collect()) == {
        key: sum(key < size for size in sizes) for key in range(100)
    }
    assert len(list(tmp_path.iterdir())) <= 5


def test_a_settlement_is_alerted_once_and_only_after_its_due_date(
    spark, inbox, root, crash_and_restart
):
    job = UnpostedAlerts(spark, root)

    def alerts_after(**rows: list[dict]) -> list:
        inbox.arrive(**rows)
        job.start(inbox.feeds(), inbox.stream("completed")).awaitTermination()
        return sorted(
            total for (total,) in count_rows(job.alerts.read(), "total").elements()
        )

    waiting = [*map(settlement, (1, 2, 2, 3, 4)), settlement(5, business_date=day(1))]
    too_early = posting(-4, business_date=day(-1))
    on_the_due_date = posting(-1, business_date=day(3))
    assert alerts_after(network=waiting, ledger=[too_early, on_the_due_date]) == []

    inbox.arrive(
        ledger=[posting(-2, business_date=day(3)), posting(-3, business_date=day(4))]
    )
    crash_and_restart(job, inbox.feeds(), inbox.stream("completed"))
    assert alerts_after() == [3, 4]
    assert alerts_after(network=[settlement(1), settlement(6)]) == [3, 4, 6]
    assert alerts_after(completed=[{"business_date": day(4)}]) == [3, 4, 5, 6]


def test_command_line(spark, inbox, root, tmp_path):
    inbox.arrive(network=[settlement(5, bin=7)], ledger=[posting(-2)])
    folders = (f"--{side}={tmp_path}/inbox/{side}" for side in ("network", "ledger"))
    assert (
        cli.main(["stream", "drawdown", *folders, "--output", root, "--bins", "7"])
        == cli.EXIT_OK
    )
    assert count_rows(LiveDrawdown(spark, root).table.read(), "net") == {(3,): 1}
