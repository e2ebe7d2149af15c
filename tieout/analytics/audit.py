"""Audit trail: row-level dispositions and control total breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from tieout.feeds import Feeds
from tieout.functions.keys import DAY_KEY, MatchKeys
from tieout.functions.money import NO_IMPACT, cents, sum_money
from tieout.operators.drawdown import UNKNOWN, filter_feeds_by_bank, report_drawdown
from tieout.operators.filters import UNBATCHED
from tieout.operators.frames import broadcast_if_small, union_by_name
from tieout.operators.groups import running_sum
from tieout.operators.matcher import Matcher
from tieout.operators.normalize import (
    NET_CONTRIBUTION,
    project_ledger_match_columns,
    project_network_match_columns,
    normalize_feeds,
    union_sides,
)
from tieout.schemas import MONEY
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint

_ROW_KEY = ("side", "row_id", "business_date")
_TIMES_REPORTED = "(times_listed + times_fee_mismatch)"
_LATE_OUTCOMES = ("relaxed", "reversal", "paired", "reported")
_BLOCK_BITS = 12


def _early_outcome_sql(keys: MatchKeys) -> str:
    """Return SQL for the outcome of a normalized row that is unmatchable or cleared by the exact pass."""
    return f"CASE WHEN NOT {keys.keyed} THEN 'unkeyed' WHEN total IS NULL THEN 'null_total' ELSE 'exact' END"


def _get_late_outcomes(matcher: Matcher) -> DataFrame:
    """Return ``outcome`` and ``times_reported`` for the small fraction of rows unmatched after the exact pass."""
    trace = checkpoint(matcher.trace())
    cleared = trace.filter("cleared_by IS NOT NULL").selectExpr(
        *_ROW_KEY, "program", "total", "cleared_by AS outcome"
    )
    classified = matcher.verdicts(trace).selectExpr(
        *_ROW_KEY,
        "program",
        "total",
        f"if({_TIMES_REPORTED} > 0, 'reported', 'paired') AS outcome",
        f"{_TIMES_REPORTED} AS times_reported",
    )
    return union_by_name(cleared, classified)


def _with_disposition(df: DataFrame, late_outcomes: DataFrame) -> DataFrame:
    return df.join(
        late_outcomes.drop("program", "total"), list(_ROW_KEY), "left"
    ).selectExpr(
        "* EXCEPT (early_outcome, outcome, times_reported)",
        "coalesce(outcome, early_outcome) AS disposition",
        "coalesce(times_reported, 0) AS times_reported",
    )


def row_disposition(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the stage that dropped, cleared or reported each feed row, and how many times it was reported."""
    network_drop_reason = f"CASE WHEN impact = '{NO_IMPACT}' THEN 'no_impact' WHEN value = 0 THEN 'zero_total' END"
    ledger_drop_reason = f"CASE WHEN coalesce(total, 0) = 0 THEN 'zero_total' WHEN NOT {UNBATCHED} THEN 'batched' END"
    all_rows = union_sides(
        project_network_match_columns(
            feeds.network, settings, [expr(f"{network_drop_reason} AS dropped")]
        ),
        project_ledger_match_columns(
            feeds.ledger, settings, [expr(f"{ledger_drop_reason} AS dropped")]
        ),
    ).selectExpr(
        *_ROW_KEY,
        f"coalesce(dropped, {_early_outcome_sql(settings.keys)}) AS early_outcome",
    )
    return _with_disposition(all_rows, _get_late_outcomes(Matcher.of(feeds, settings)))


def match_rate_by_program(matcher: Matcher) -> DataFrame:
    """Count the normalized rows cleared by each pass or left for manual review, per day, side and program.

    Exact matches are the vast majority of rows, so their count is derived by subtraction without materializing them.
    """
    all_rows = matcher.rows.selectExpr(
        *DAY_KEY, "side", "program", f"NOT {matcher.keys.matchable} AS lost"
    )
    late_count_columns = [f"{outcome}_rows" for outcome in _LATE_OUTCOMES]
    return (
        union_by_name(all_rows, _get_late_outcomes(matcher))
        .groupBy(*DAY_KEY, "side", expr(f"coalesce(program, '{UNKNOWN}') AS program"))
        .agg(
            expr("count(lost) AS row_count"),
            expr("count_if(lost) AS lost_rows"),
            *(
                expr(f"count_if(outcome = '{outcome}') AS {outcome}_rows")
                for outcome in _LATE_OUTCOMES
            ),
            sum_money("if(outcome = 'reported', abs(total), NULL)").alias(
                "reported_value"
            ),
        )
        .selectExpr(
            *DAY_KEY,
            "side",
            "program",
            "row_count",
            f"row_count - lost_rows - {' - '.join(late_count_columns)} AS exact_rows",
            *late_count_columns,
            "lost_rows",
            "reported_value",
            "(row_count - lost_rows - reported_rows) / row_count AS match_rate",
        )
    )


def explain_difference_check(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Break each day's difference check into five components that sum to it exactly.

    * ``other_banks``: the exceptions cover all banks, while the drawdown covers only one
    * ``unkeyed``: the bank's rows without a trace number or transaction time are excluded from matching
    * ``unreported``: rows that matched even though their group doesn't balance
    * ``overreported``: rows that are reported more than once
    * ``rounding``: the drawdown rounds each sum, while matching rounds each row
    """
    matcher = Matcher.of(feeds, settings)
    is_keyed = settings.keys.keyed
    contributions = union_by_name(
        feeds.distinct(*DAY_KEY),
        report_drawdown(feeds, settings).selectExpr(
            *DAY_KEY, "net AS difference_check", "net AS rounding"
        ),
        normalize_feeds(filter_feeds_by_bank(feeds, settings), settings)
        .filter("program IS NOT NULL")
        .selectExpr(
            *DAY_KEY,
            f"if({is_keyed}, {NET_CONTRIBUTION}, NULL) AS other_banks",
            f"if({is_keyed}, NULL, {NET_CONTRIBUTION}) AS unkeyed",
            f"-{NET_CONTRIBUTION} AS rounding",
        ),
        matcher.verdicts().selectExpr(
            *DAY_KEY,
            f"-{_TIMES_REPORTED} * {NET_CONTRIBUTION} AS difference_check",
            # Other banks' rows are all keyed rows minus this bank's. Uncleared rows have the same net as all keyed rows.
            f"-{NET_CONTRIBUTION} AS other_banks",
            f"if({_TIMES_REPORTED} = 0, {NET_CONTRIBUTION}, NULL) AS unreported",
            f"least(1 - {_TIMES_REPORTED}, 0) * {NET_CONTRIBUTION} AS overreported",
        ),
    )
    columns = (
        "difference_check",
        "other_banks",
        "unkeyed",
        "unreported",
        "overreported",
        "rounding",
    )
    return contributions.groupBy(*DAY_KEY).agg(
        *(sum_money(name).alias(name) for name in columns)
    )


def sample_for_audit(matcher: Matcher, num_points: int = 200) -> DataFrame:
    """Return a monetary-unit sample of the normalized postings with their dispositions.

    Postings are selected at evenly spaced points along the cumulative sum of absolute totals, in file order.
    The sample is deterministic, and larger postings are more likely to be selected.
    """
    postings = matcher.rows.filter("side = 'ledger'").select(
        *_ROW_KEY,
        "total",
        expr(f"{_early_outcome_sql(matcher.keys)} AS early_outcome"),
        cents("abs(total)").alias("size"),
    )
    sample, late_outcomes = run_concurrently(
        postings.sparkSession,
        lambda: _find_sampled_postings(postings, num_points),
        lambda: _get_late_outcomes(matcher),
    )
    return _with_disposition(sample, late_outcomes).selectExpr(
        "row_id",
        *DAY_KEY,
        "total",
        f"CAST(reach * 0.01 AS {MONEY}) AS running_total",
        "hits",
        "disposition",
    )


def _find_sampled_postings(postings: DataFrame, num_points: int) -> DataFrame:
    """Return the sampled postings with ``hits`` (sampling point count) and ``reach`` (inclusive cumulative size).

    Consecutive postings are pre-aggregated into blocks, so only blocks containing a sampling point need sorting.
    """
    postings_with_block = postings.withColumn(
        "block", shiftright("row_id", _BLOCK_BITS)
    )
    block_key = [*DAY_KEY, "block"]
    block_totals = checkpoint(
        postings_with_block.groupBy("side", *block_key).agg(F.sum("size").alias("size"))
    )
    (total_cents,) = block_totals.selectExpr("coalesce(sum(size), 0)").first()

    def cumulative_points_sql(position: str) -> str:
        # Point i is at (2i - 1) * total_cents / (2 * num_points). Solving for i needs only integer arithmetic.
        return f"((CAST({position} AS decimal(20,0)) * {2 * num_points} + {total_cents}) div nullif({2 * total_cents}, 0))"

    def filter_sampled(intervals: DataFrame) -> DataFrame:
        hits_sql = f"int({cumulative_points_sql('reach')} - {cumulative_points_sql('reach - size')}) AS hits"
        return intervals.selectExpr("*", hits_sql).filter("hits > 0")

    sampled_blocks = filter_sampled(
        running_sum(block_totals, ["side"], block_key, "size", "reach")
    )
    block_offsets = broadcast_if_small(
        sampled_blocks.selectExpr(*block_key, "reach - size AS start"), num_points
    )
    cumulative_size = col("start") + F.sum("size").over(
        Window.partitionBy(*block_key).orderBy("row_id")
    )
    return checkpoint(
        filter_sampled(
            postings_with_block.join(block_offsets, block_key).withColumn(
                "reach", cumulative_size
            )
        )
    )
