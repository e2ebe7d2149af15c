"""End-to-end job tests covering published output and the preservation of existing data."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.builders import (
    csv_lines,
    day,
    write_landing_file,
    make_feeds,
    posting,
    settlement,
    generate_messy_tables,
    write_tables,
)
from tests.expected import count_rows
from tieout import (
    FeedError,
    ReportStore,
    Settings,
    cli,
    reconcile,
    reconcile_each_bank,
    reconcile_landed_files,
)
from tieout.operators.cascade import trace_cascade
from tieout.operators.drawdown import (
    DAY_AND_ISSUER,
    compute_bank_drawdown,
    with_issuers,
)
from tieout.operators.matcher import Matcher
from tieout.operators.reports import build_report_input
from tieout.plans import queries
from tieout.plans.backfill import Backfill
from tieout.plans.journal import Journal
from tieout.plans.publishing import DrawdownFiles, sink_drawdown_csv, sink_report_bundle
from tieout.schemas import OVERPOSTS_REPORT, REPORTS
from tieout.sources.partitioned import FILE_FORMATS
from tieout.sources.tables import read_feeds
from tieout.workspace import CHECKPOINT_SETTING, get_shared_dir

# Offset the reissue row IDs because the SQL definitions require IDs to be unique across all days.
LEDGER_AFTER_REISSUES = """
    SELECT * FROM stored_ledger_feed ANTI JOIN ledger_reissues USING (business_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (issue_no) REPLACE (row_id + 1000000000000 AS row_id)
    FROM ledger_reissues
    QUALIFY issue_no = max(issue_no) OVER (PARTITION BY business_date)
"""


def list_part_files(directory: Path, path_substring: str = "") -> set[Path]:
    return {path for path in directory.rglob("part-*") if path_substring in str(path)}


@pytest.fixture
def landing(tmp_path) -> str:
    """Write five days of files: two valid, and one each with a missing file, duplicate file and bad header."""
    landing_dir = tmp_path / "in"
    for day_of_month in (5, 6, 7, 8, 9):
        network = csv_lines(
            "network",
            [settlement(20, fee=1), "cut", settlement(day_of_month, card="0002")],
        )
        write_landing_file(
            landing_dir / "network" / f"D19030{day_of_month}.settlement.csv", network
        )
    write_landing_file(landing_dir / "again" / "D190307.settlement.csv", [])
    write_landing_file(
        landing_dir / "2019_03_05_pin_detail.csv",
        csv_lines("ledger", [posting(-20), posting(-3, card="0003")]),
    )
    write_landing_file(landing_dir / "2019_03_07_pin_detail.csv", ["wrong"])
    write_landing_file(landing_dir / "2019_03_08_pin_detail.csv", ["wrong"])
    write_landing_file(
        landing_dir / "2019_03_09_pin_detail.csv", csv_lines("ledger", [])
    )
    return str(landing_dir)


def test_invalid_day_does_not_block_other_days(spark, landing, tmp_path):
    output_dir = tmp_path / "out"
    summary_df = reconcile_landed_files(
        spark, landing, str(output_dir), settings=Settings(bins=(111111,))
    )
    columns = (
        "business_date",
        "status",
        "network_only_rows",
        "overpost_rows",
        "fee_rows",
        "total_difference",
    )
    assert sorted(count_rows(summary_df, *columns)) == [
        (day(0), "reconciled", 1, 1, 1, 3),
        (day(1), "missing", None, None, None, None),
        (day(2), "ambiguous", None, None, None, None),
        (day(3), "bad_header", None, None, None, None),
        (day(4), "reconciled", 2, 0, 0, 30),
    ]
    assert {path.parent.name for path in list_part_files(output_dir)} == {
        f"business_date={day(n)}" for n in (0, 4)
    }
    assert count_rows(
        DrawdownFiles(spark, str(output_dir / "drawdown_csv")).read(), "dataset"
    ) == {
        ("network",): 2,
        ("ledger",): 1,
        ("merged",): 2,
    }
    assert count_rows(
        spark.read.parquet(str(output_dir / "quarantine" / "network")), "line_text"
    ) == {("cut",): 2}


def test_strict_mode_raises_on_missing_file_and_writes_nothing(
    spark, landing, tmp_path
):
    with pytest.raises(FeedError, match="2019_03_06_pin_detail.csv"):
        reconcile_landed_files(
            spark, landing, str(tmp_path / "out"), day(0), day(1), strict=True
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_publish_overwrites_only_target_partition_even_with_empty_result(
    spark, tmp_path, file_format
):
    merchants = [None, "", ' a, "b" ', "two\nlines\\", "\x00#é"]
    ledger = [
        posting(-1 - n, card=f"000{n}", merchant=name, business_date=day(1))
        for n, name in enumerate(merchants)
    ]
    store = ReportStore(spark, str(tmp_path), file_format)
    first_result = reconcile(make_feeds(spark, [settlement(5)], ledger))
    store.publish(first_result)
    other_day_files = list_part_files(tmp_path, str(day(1)))

    store.publish(reconcile(make_feeds(spark, [settlement(5)], [posting(-5)])))
    assert store.read("network_only").isEmpty()
    assert len(list_part_files(tmp_path / "fees")) == 2
    assert list_part_files(tmp_path, str(day(1))) == other_day_files
    assert store.read("overposts").dtypes == list(OVERPOSTS_REPORT.items())
    assert count_rows(store.read("overposts")) == count_rows(first_result.overposts)
    assert count_rows(store.recount()) == count_rows(store.read("controls"))


def test_drawdown_rerun_overwrites_date_partition(spark, tmp_path):
    for ledger in ([posting(-2, program="#1")], []):
        feeds = make_feeds(spark, [settlement(5, program="#1")], ledger)
        files = sink_drawdown_csv(compute_bank_drawdown(feeds), [day(0)], str(tmp_path))
    assert count_rows(files.read()) == {
        ("network", day(0), "#1", 5, None, None): 1,
        ("merged", day(0), "#1", 5, 0, 5): 1,
    }


def test_republish_removes_stale_issuer_partitions(spark, tmp_path):
    for bank in ("Misspelt/Bänk " * 100, "BankA"):
        result = reconcile_each_bank(
            make_feeds(spark, [settlement(5)], [posting(-5, bank=bank)])
        )
        store = sink_report_bundle(result, str(tmp_path))
    assert count_rows(
        store.recount(), "issuer", "network_only_rows", "overpost_rows"
    ) == {("BankA", 0, 0): 1}


def test_reconcile_each_bank_shuffles_only_payments_unbalanced_within_bank(
    spark, monkeypatch
):
    bank_by_card = {None: "BankA", "1": "BankA", "2": "BankB", "3": None}
    network = [
        *(settlement(5, card) for card in bank_by_card),
        settlement(5, "4", bin=None),
    ]
    ledger = [
        *(posting(-5, card, bank=bank) for card, bank in bank_by_card.items()),
        posting(-5, "4", bank=None),
    ]
    monkeypatch.setattr(
        "tieout.operators.matcher.trace_cascade",
        cascade_spy := Mock(wraps=trace_cascade),
    )
    reconcile_each_bank(make_feeds(spark, network, ledger))
    expected_unbalanced = [
        ("2", "BankA"),
        ("2", "BankB"),
        ("3", "BankA"),
        ("3", "(unknown)"),
    ]
    assert count_rows(cascade_spy.call_args.args[0], "last_four", "issuer") == Counter(
        expected_unbalanced
    )


@pytest.mark.parametrize("payments", [0, 300])
def test_prefilter_preserves_per_bank_results_on_messy_duplicate_or_empty_input(
    spark, payments
):
    tables = generate_messy_tables(seed=5, payments=payments)
    feeds = make_feeds(
        spark,
        *(tables[name] + tables[name][::5] for name in ("network_feed", "ledger_feed")),
    )
    unfiltered_df = Matcher(
        build_report_input(with_issuers(feeds), scope=DAY_AND_ISSUER),
        scope=DAY_AND_ISSUER,
    ).reported()
    assert Counter(reconcile_each_bank(feeds).verdicts.collect()) == Counter(
        unfiltered_df.collect()
    )


def test_run_and_rerun_do_not_shuffle_balanced_payments(spark, tmp_path, monkeypatch):
    cards = [None, *map(str, range(50))]
    data_dir = write_tables(
        tmp_path,
        network_feed=[settlement(5, card) for card in cards],
        ledger_feed=[posting(-5, card) for card in cards[1:]],
        ledger_reissues=[posting(-5, card, issue_no=1) for card in (*cards, "7")],
    )
    monkeypatch.setattr(
        "tieout.operators.matcher.trace_cascade",
        cascade_spy := Mock(wraps=trace_cascade),
    )
    result_df = queries.rerun_reissued_days(spark, data_dir)
    assert [
        count_rows(call.args[0], "last_four") for call in cascade_spy.call_args_list
    ] == [{(None,): 1}, {("7",): 3}]
    assert count_rows(result_df.filter("row_count > 0"), "report", "total") == {
        ("drawdown", -5): 1,
        ("overposts", -5): 1,
    }


@pytest.mark.parametrize("payments", [0, 300])
def test_prefilter_preserves_results_on_messy_duplicate_or_empty_input(spark, payments):
    tables = generate_messy_tables(seed=5, payments=payments)
    feeds = make_feeds(
        spark,
        *(tables[name] + tables[name][::5] for name in ("network_feed", "ledger_feed")),
    )
    unfiltered_df = Matcher(build_report_input(feeds)).reported()
    assert Counter(reconcile(feeds).verdicts.collect()) == Counter(
        unfiltered_df.collect()
    )


def test_backfill_resumes_after_a_failed_write(spark, tmp_path, monkeypatch):
    network = [settlement(1 + offset, business_date=day(offset)) for offset in range(4)]
    feeds = make_feeds(spark, network, [posting(-9, card="0009", business_date=day(2))])
    store = ReportStore(spark, str(tmp_path))
    publish_dataset = store.publish_dataset

    def fail_midway(result, name):
        if name == "overposts" and day(2) in result.days:
            raise OSError("storage is gone")
        publish_dataset(result, name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "publish_dataset", fail_midway)
        Backfill(store).run(feeds, days_per_chunk=2)

    assert Backfill(store).run(feeds) == [day(2), day(3)]
    assert dict(Backfill(store).finished().collect()) == {
        day(0): 1,
        day(1): 1,
        day(2): 2,
        day(3): 2,
    }
    expected = reconcile(feeds)
    for report in REPORTS:
        assert count_rows(store.read(report)) == count_rows(getattr(expected, report))
    written_files = list_part_files(tmp_path)
    assert (
        Backfill(store).run(feeds) == [] and list_part_files(tmp_path) == written_files
    )


def test_cli_reconciles_landed_files(spark, landing, tmp_path, capsys):
    command = [
        "files",
        "--landing",
        landing,
        "--output",
        str(tmp_path / "out"),
        "--bins",
        "111111",
    ]
    assert (
        cli.main([*command, "--date", "2019-03-05", "--format", "csv"]) == cli.EXIT_OK
    )
    assert "|2019-03-05|reconciled|3.00|0.00|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert (
        cli.main([*command, "--from", "2019-03-06", "--to", "2019-03-08"])
        == cli.EXIT_DAYS_SKIPPED
    )
    assert cli.main([*command, "--strict"]) == cli.EXIT_BAD_INPUT
    assert "has landed more than once" in capsys.readouterr().err


def test_cli_validates_files(spark, landing, tmp_path, capsys):
    command = ["validate", "--landing", landing, "--output", str(tmp_path / "out")]
    assert cli.main([*command, "--date", "2019-03-05"]) == cli.EXIT_OK
    assert "|network|2019-03-05|true||3|0|1|0|2|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert cli.main([*command, "--from", "2019-03-08"]) == cli.EXIT_DAYS_SKIPPED
    assert "The header of 2019_03_08_pin_detail.csv lacks" in capsys.readouterr().err
    assert (
        cli.main([*command, "--from", "2019-03-08", "--to", "2019-03-07"])
        == cli.EXIT_BAD_INPUT
    )


def test_cli_carry_catches_up_on_missed_days(spark, tmp_path, capsys):
    postings = [posting(-4, business_date=day(1)), posting(-5, business_date=day(3))]
    data_dir = write_tables(
        tmp_path / "data",
        network_feed=[settlement(4), settlement(5)],
        ledger_feed=postings,
    )
    for run_date, status in ((day(0), "open"), (day(3), "cleared")):
        assert (
            cli.main(
                [
                    "carry",
                    "--data",
                    data_dir,
                    "--output",
                    str(tmp_path / "out"),
                    f"--date={run_date}",
                ]
            )
            == cli.EXIT_OK
        )
        assert f"|{status}|network|2|" in capsys.readouterr().out.replace(" ", "")


def test_cli_reconciles_tables_and_reissues(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        network_feed=[settlement(4)],
        ledger_reissues=[posting(-4, issue_no=1)],
    )
    path_args = [
        "--data",
        data_dir,
        "--output",
        str(tmp_path / "out"),
        "--register",
        str(tmp_path / "register"),
    ]
    for command, difference, status in (
        ("tables", "4.00", "unchanged"),
        ("reissue", "0.00", "resolved"),
    ):
        assert cli.main([command, *path_args]) == cli.EXIT_OK
        assert f"|2019-03-05|{difference}|0.00|" in capsys.readouterr().out.replace(
            " ", ""
        )
        assert count_rows(
            spark.read.parquet(path_args[-1]), "status", "first_amount"
        ) == {(status, 4): 1}
    assert cli.main(["query", "report_drawdown", "--data", data_dir]) == cli.EXIT_OK
    assert "Alpha" in capsys.readouterr().out


def test_reissue_uses_existing_store_partitioning_and_format(spark, tmp_path, capsys):
    network = [
        settlement(4),
        settlement(9, "0002", bin=999999),
        settlement(1, business_date=day(1)),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        network_feed=network,
        ledger_reissues=[posting(-4, issue_no=1)],
    )
    path_args = ["--data", data_dir, "--output", str(tmp_path / "out")]
    assert (
        cli.main(["tables", *path_args, "--each-bank", "--format", "csv"])
        == cli.EXIT_OK
    )
    assert cli.main(["reissue", *path_args]) == cli.EXIT_OK
    assert cli.main(["tables", *path_args]) == cli.EXIT_BAD_INPUT
    assert "are csv by business_date and issuer" in capsys.readouterr().err
    published_df = spark.read.csv(str(tmp_path / "out" / "network_only"), header=True)
    assert count_rows(published_df, "business_date", "issuer_folder") == {
        (day(0), "BankB"): 1,
        (day(1), "BankA"): 1,
    }


@pytest.mark.parametrize(
    "options", [["--date", "2019-03-05"], ["--to", "2019-03-05", "--each-bank"]]
)
def test_rerun_clears_requested_day_with_no_source_rows(spark, tmp_path, options):
    initial_rows = [settlement(4), settlement(1, business_date=day(1))]
    for run_index, (network, run_options) in enumerate(
        ((initial_rows, options[2:]), ([], options))
    ):
        data_dir = write_tables(tmp_path / f"data-{run_index}", network_feed=network)
        assert (
            cli.main(
                [
                    "tables",
                    "--data",
                    data_dir,
                    "--output",
                    str(tmp_path / "out"),
                    *run_options,
                ]
            )
            == cli.EXIT_OK
        )
    assert count_rows(
        spark.read.parquet(str(tmp_path / "out" / "network_only")), "business_date"
    ) == {(day(1),): 1}


def test_cli_load_accepts_any_year_and_reports_missing_files(spark, tmp_path, caplog):
    write_landing_file(
        tmp_path / "in" / "D260305.settlement.csv",
        csv_lines("network", [settlement(5)]),
    )
    write_landing_file(
        tmp_path / "in" / "2026_03_05_pin_detail.csv",
        csv_lines("ledger", [posting(-5)]),
    )
    command = [
        "load",
        "--landing",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "feeds"),
    ]
    assert cli.main([*command, "--date", "2026-03-05"]) == cli.EXIT_OK
    assert list(map(str, read_feeds(spark, str(tmp_path / "feeds")).days())) == [
        "2026-03-05"
    ]
    assert cli.main([*command, "--date", "2026-03-06"]) == cli.EXIT_DAYS_SKIPPED
    assert "No network file D260306.settlement.csv" in caplog.text


def test_journal_corrects_differences_not_explained_by_timing_or_batches(
    spark, tmp_path
):
    network = [
        settlement(5, None),
        settlement(10, "fee", fee=2),
        settlement(3, "late"),
        settlement(4, "batched"),
        settlement(6, "renamed", stan="000002", caname="OTHER"),
    ]
    ledger = [
        posting(-10, "fee"),
        posting(-3, "late", business_date=day(1)),
        posting(-4, "batched", batchnumber=1),
        posting(-6, "renamed"),
        *[posting(-7, "twice", business_date=day(1))] * 2,
    ]
    journal = Journal(spark, str(tmp_path / "journal"))
    journal.propose(make_feeds(spark, network, ledger))
    first_day_entries = [
        (day(0), 1, None, "000001", "post", -5, 1),
        (day(0), 2, "fee", "000001", "adjust", -2, 2),
        (day(0), 3, "renamed", "000001", "back_out", 6, 1),
        (day(0), 4, "renamed", "000002", "post", -6, 1),
    ]
    second_day_entries = [(day(1), 1, "twice", "000001", "back_out", 14, 2)]
    assert count_rows(journal.entries.read().drop("program")) == Counter(
        first_day_entries + second_day_entries
    )
    assert count_rows(
        journal.links.read().filter("entry_no = 2"), "side", "row_id"
    ) == {("network", 2): 1, ("ledger", 1): 1}

    data_dir = write_tables(
        tmp_path / "data", ledger_feed=[posting(0, business_date=day(1))]
    )
    assert (
        cli.main(["journal", "--data", data_dir, "--output", str(tmp_path / "journal")])
        == cli.EXIT_OK
    )
    assert count_rows(journal.entries.read().drop("program")) == Counter(
        first_day_entries
    )
    assert journal.links.read().count() == 5


def test_cli_query_reads_settings_file(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", network_feed=[settlement(4), settlement(9, bin=999999)]
    )
    settings_path = tmp_path / "settings.toml"
    command = [
        "query",
        "drawdown_running_balance",
        "--data",
        data_dir,
        "--settings",
        str(settings_path),
    ]
    settings_path.write_text('bank = "BankB"\ndrawdown_aliases = { Alpha = "Omega" }')
    assert cli.main(command) == cli.EXIT_OK
    assert "|Omega|2019-03-05|9.00|" in capsys.readouterr().out.replace(" ", "")

    settings_path.write_text('bnak = "BankB"')
    assert cli.main(command) == cli.EXIT_BAD_INPUT
    assert "bnak" in capsys.readouterr().err


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    assert (
        cli.main(["query", "month_end_summary", "--data", str(tmp_path)])
        == cli.EXIT_BAD_INPUT
    )
    assert "has no table ledger_feed.parquet" in capsys.readouterr().err


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in get_shared_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
