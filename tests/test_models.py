"""Tests that evaluate the models against simple baselines on held-out days."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tests.builders import day, make_df, make_feeds, posting, settlement, write_tables
from tests.expected import collect_rows, count_rows
from tieout import read_feeds
from tieout.models import queries
from tieout.models.exception_patterns import (
    PATTERN_ATTRIBUTES,
    cluster_exception_patterns,
)
from tieout.models.forecast import forecast_drawdown, forecast_week
from tieout.models.late_posting import predict_late_posting
from tieout.models.match_scorer import learn_match_scorer, score_pairs
from tieout.operators.drawdown import report_drawdown
from tieout.schemas import SIDES
from tieout.sources.tables import read_table

PAIR_COLUMNS = ["network_row_id", "ledger_row_id"]


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_feed_column(data_dir: str, side: str, column: str) -> pd.Series:
    return pd.read_parquet(
        f"{data_dir}/{side}_feed.parquet", columns=["row_id", column]
    ).set_index("row_id")[column]


def test_match_scorer_outperforms_trace_number_baseline(spark, large_dir):
    scored_pdf = queries.learn_match_scorer(spark, large_dir).toPandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and not scored_pdf.duplicated(PAIR_COLUMNS).any()
    )
    holdout_pdf = scored_pdf[scored_pdf.fold == "test"]
    network_stan, ledger_stan = (
        holdout_pdf[f"{side}_row_id"].map(read_feed_column(large_dir, side, "stan"))
        for side in SIDES
    )
    baseline_auc = area_under_roc(
        network_stan == ledger_stan.str[-6:], holdout_pdf.is_match
    )
    assert (
        area_under_roc(holdout_pdf.score, holdout_pdf.is_match)
        >= baseline_auc + (1 - baseline_auc) / 2
    )


def test_match_scorer_does_not_train_on_holdout_labels(spark, sample_dir, tmp_path):
    feeds = read_feeds(spark, sample_dir)
    reviews_df = read_table(spark, sample_dir, "match_reviews")
    scored_df = learn_match_scorer(reviews_df, feeds, str(tmp_path / "first"))
    reviews_with_fold_df = reviews_df.join(
        scored_df.select(*PAIR_COLUMNS, "fold"), PAIR_COLUMNS
    )
    flipped_df = reviews_with_fold_df.withColumn(
        "is_match", expr("is_match <> (fold = 'test')")
    )
    expected = count_rows(scored_df, *PAIR_COLUMNS, "score")
    assert (
        count_rows(
            learn_match_scorer(flipped_df, feeds, str(tmp_path / "second")),
            *PAIR_COLUMNS,
            "score",
        )
        == expected
    )
    assert (
        count_rows(
            score_pairs(scored_df.select(*PAIR_COLUMNS), feeds, str(tmp_path / "first"))
        )
        == expected
    )


def test_match_scorer_uses_latest_label_and_handles_empty_training_set(spark, tmp_path):
    def make_review(
        review_id: int, hour: int, is_match: bool | None, ledger_row_id: int = 1
    ) -> dict:
        pair = {"network_row_id": 1, "ledger_row_id": ledger_row_id}
        reviewed_at = datetime(2019, 3, 6, hour, tzinfo=UTC)
        return {
            "review_id": review_id,
            "is_match": is_match,
            "reviewed_at": reviewed_at,
            **pair,
        }

    orphan_review = make_review(5, 9, True, ledger_row_id=99)
    reviews = [
        make_review(1, 9, False),
        make_review(2, 9, True),
        make_review(3, 8, False),
        make_review(4, 10, None),
        orphan_review,
    ]
    feeds = make_feeds(
        spark,
        [settlement(None, None, None, stan=None, caname="")],
        [posting(0, merchant="")],
    )
    scored_df = learn_match_scorer(
        make_df(spark, "match_reviews", reviews), feeds, str(tmp_path / "model")
    )
    assert count_rows(scored_df) == {(1, 1, "test", True, 0.5): 1}


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["few", "many"])
def test_near_match_scores_agree_with_analyst_labels(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tieout.models.match_scorer.BROADCAST_ROWS", broadcast_rows)
    # All rows share one business date, so holding out the last week would leave no training data.
    network, ledger, reviews = [], [], []
    for i in range(60):
        is_match, card = i % 2 == 0, f"{i:04}"
        network.append(settlement(5, card, row_id=i, caname=None if i % 3 else "SHOP"))
        ledger.append(
            posting(
                "-5.01",
                card,
                "10:00:30",
                row_id=i,
                stan="000001" if is_match else "000002",
            )
        )
        pair = {
            "network_row_id": i,
            "ledger_row_id": i,
            "reviewed_at": datetime(2019, 3, 6, tzinfo=UTC),
        }
        reviews.append({"review_id": i, "is_match": is_match, **pair})
    data_dir = write_tables(
        tmp_path, network_feed=network, ledger_feed=ledger, match_reviews=reviews[:40]
    )
    scored_df = queries.score_near_matches(spark, data_dir).selectExpr(
        *PAIR_COLUMNS, "score > 0.5 AS likely"
    )
    assert count_rows(scored_df) == {(i, i, i % 2 == 0): 1 for i in range(60)}


def test_late_posting_model_learns_cutoff_time(spark):
    network, ledger = [], []
    for offset, hour in product(range(20), range(24)):
        payment = {"card": f"{offset:02}{hour:02}", "clock": f"{hour:02}:30:00"}
        network.append(settlement(5, business_date=day(offset), **payment))
        if hour >= 18:
            ledger.append(posting(-5, business_date=day(offset + 1), **payment))
    network += [
        settlement(5, None, "junk", business_date=day(offset))
        for offset in (0, 15, 15, 20)
    ]
    scored_pdf = predict_late_posting(make_feeds(spark, network, ledger)).toPandas()
    assert len(scored_pdf) == len(network) and scored_pdf.score.between(0, 1).all()
    holdout_pdf = scored_pdf[scored_pdf.fold == "test"]
    assert area_under_roc(holdout_pdf.score, holdout_pdf.cleared) == 1


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    weekday_amounts = (100, 100, 100, 100, 100, 20, 0)
    network = [
        settlement(
            scale * weekday_amounts[offset % 7],
            program=f"Program {scale}",
            business_date=day(offset),
        )
        for scale, offset in product(range(1, 31), range(27))
    ]
    edge_cases = [
        settlement(9_000, program="Program 1"),
        settlement(None, program="Idle"),
        settlement(7, program=None),
    ]
    forecast = collect_rows(
        forecast_drawdown(report_drawdown(make_feeds(spark, network + edge_cases)))
    )
    assert len(forecast) == 31 * 7
    assert all(
        row["forecast"] == pytest.approx(float(row["actual"]), rel=0.05)
        for row in forecast
    )


def test_forecast_trains_on_full_history(spark):
    recent_rows = [
        settlement(100, business_date=day(-days_ago)) for days_ago in range(1, 29)
    ]
    older_rows = [
        settlement(300, business_date=day(-days_ago)) for days_ago in range(29, 300)
    ]
    sentinel_date_rows = [settlement(1, business_date=date.min)]
    for history, expected_amount in (
        (recent_rows, 100),
        (recent_rows + older_rows + sentinel_date_rows, 300),
    ):
        forecast = collect_rows(
            forecast_week(report_drawdown(make_feeds(spark, history)), day(0))
        )
        assert [row["forecast"] for row in forecast] == pytest.approx(
            [expected_amount] * 7, rel=0.01
        )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, folder):
    forecast_df = queries.forecast_drawdown(spark, request.getfixturevalue(folder))
    model_error, baseline_error = forecast_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(last_week - actual))"
    ).first()
    assert model_error < baseline_error


def test_forecast_does_not_train_on_holdout_week(spark, tangled_dir):
    drawdown_df = report_drawdown(read_feeds(spark, tangled_dir))
    forecast = collect_rows(forecast_drawdown(drawdown_df))
    assert set(count_rows(forecast, "program").values()) == {7}
    is_holdout = col("business_date") >= min(row["business_date"] for row in forecast)
    perturbed_df = drawdown_df.withColumn(
        "network_total", when(is_holdout, 999).otherwise(col("network_total"))
    )
    columns = ("business_date", "program", "last_week", "forecast")
    assert count_rows(forecast_drawdown(perturbed_df), *columns) == count_rows(
        forecast, *columns
    )


def test_exception_patterns_rank_injected_cause_above_highest_volume_acquirer(spark):
    rng = random.Random(1)
    network, ledger, injected_count = [], [], 0
    for i in range(3000):
        acquirer = rng.choice(["BIG"] * 8 + ["AQ02", "AQ03"])
        entry_mode = rng.choice(["010", "051", None])
        payment = {"card": f"{i:04}", "clock": f"{rng.randrange(24):02}:00:00"}
        network.append(
            settlement(
                5, acquirernetworkid=acquirer, posentrymode=entry_mode, **payment
            )
        )
        if (acquirer, entry_mode) == ("AQ02", "010"):
            injected_count += 1
        elif rng.random() > 0.08:
            ledger.append(posting(-5, **payment))
    patterns = collect_rows(
        cluster_exception_patterns(make_feeds(spark, network, ledger))
    )
    top_pattern = max(patterns, key=lambda pattern: pattern["evidence"])
    assert [top_pattern[name] for name in (*PATTERN_ATTRIBUTES, "exception_rows")] == [
        "AQ02",
        "010",
        None,
        None,
        None,
        injected_count,
    ]
    assert sum(pattern["exception_rows"] for pattern in patterns) == len(network) - len(
        ledger
    )
