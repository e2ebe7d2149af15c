"""Check the physical plan properties that the core queries need in order to scale."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql.functions import udf

from tieout.cli import library_queries
from tieout.sources.tables import read_table
from tieout.streaming.tables import AppendTable
from tieout.workspace import checkpoint, scratch_table

QUERIES = library_queries()


@pytest.fixture
def plans_of(spark, sample_dir, set_conf, capsys, monkeypatch):
    """Capture the physical plans of a query and its checkpoints and writes, with auto-broadcast joins disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.debug.maxToStringFields", 200)
    df_class = type(spark.range(0))

    def with_explain(materialize: Callable) -> Callable:
        return lambda df: df.explain("formatted") or materialize(df)

    monkeypatch.setattr(df_class, "checkpoint", with_explain(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(with_explain(df_class.write.fget)))

    def explain(query: str | Callable) -> str:
        QUERIES.get(query, query)(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_network", 0),
        ("net_exact_key", 1),
        ("match_cascade", 1),
        ("match_one_to_one", 1),
    ],
)
def test_number_of_shuffles(plans_of, name, shuffles):
    assert count("Exchange", plans_of(name)) == shuffles


def test_cascade_sorts_once_and_scans_each_feed_once(plans_of):
    plan = plans_of("match_cascade")
    assert (count("Sort", plan), count("Scan", plan)) == (1, 2)


@pytest.mark.parametrize("store", [checkpoint, scratch_table])
def test_captured_plans_expose_inefficiencies_upstream_of_materialization(
    plans_of, store
):
    def inefficient_query(spark, data_dir):
        udf_col = udf(lambda stan: stan, useArrow=False)("stan")
        return store(
            read_table(spark, data_dir, "network_feed").withColumn("stan", udf_col)
        ).select("stan")

    plan = plans_of(inefficient_query)
    assert "Python" in plan and re.search("ReadSchema:.*castreet", plan)


@pytest.mark.parametrize(
    "name",
    ["match_bundled_postings", "assign_closest_matches", "carry_forward_open_items"],
)
def test_follow_up_matching_stays_in_the_jvm(plans_of, name):
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plans_of(name))


def test_streaming_append_does_not_shuffle(plans_of, tmp_path):
    def append_and_read(spark, _):
        df = spark.range(9).selectExpr(
            "id", "date_from_unix_date(int(id % 3)) AS business_date"
        )
        table = AppendTable(spark, str(tmp_path), dict(df.dtypes))
        table.append(df, 0)
        return table.read()

    assert count("Exchange", plans_of(append_and_read)) == 0


def test_overposts_report_uses_no_joins_or_python_udfs(plans_of):
    plan = plans_of("report_overposts")
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)
    assert "ReadSchema" in plan and "castreet" not in plan


def test_control_totals_prune_passthrough_columns(plans_of):
    assert not re.search(
        "castreet|interchange|Cartesian|NestedLoop", plans_of("difference_check")
    )


def test_drawdown_filters_are_pushed_down(plans_of):
    assert (
        "EqualTo(bank,BankA), Or(IsNull(batchnumber),EqualTo(batchnumber,0))"
        in plans_of("report_drawdown")
    )


def test_compare_match_keys_avoids_row_expansion_and_scans_each_feed_once(
    plans_of, tangled_dir
):
    plan = plans_of(lambda spark, _: QUERIES["compare_match_keys"](spark, tangled_dir))
    assert not re.search("Generate|Expand", plan)
    assert count("Scan parquet", plan) == 2
