"""Group exceptions into recurring patterns for root cause analysis.

A *pattern* is a combination of a few attribute values, such as one acquirer late in the evening. Frequency
alone is misleading, since the largest acquirer dominates every count. A pattern is significant if its exception
rate exceeds the feed's baseline rate, with the evidence measured as a log-likelihood ratio. Each exception is
then assigned to the matching pattern with the strongest evidence.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit, struct

from tieout.feeds import Feeds
from tieout.functions.dates import seconds_since_midnight
from tieout.functions.money import sum_money
from tieout.operators.frames import null_safe_join
from tieout.operators.groups import skew_aware_join
from tieout.operators.matcher import Matcher
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint

PATTERN_ATTRIBUTES = ("acquirer", "entry_mode", "hour", "merchant", "amount_band")

_AMOUNT_BAND = """CASE WHEN abs(total) < 10 THEN 'under 10' WHEN abs(total) < 50 THEN '10 to 50'
                       WHEN abs(total) < 250 THEN '50 to 250' ELSE '250 and over' END"""
# Poisson log-likelihood ratio of the observed count against the expected count.
_EVIDENCE = "matching_exceptions * ln(matching_exceptions / expected) - (matching_exceptions - expected)"


def cluster_exception_patterns(
    feeds: Feeds,
    settings: Settings = DEFAULTS,
    max_attributes: int = 2,
    min_exceptions: int = 5,
    min_evidence: float = 4.0,
) -> DataFrame:
    """Return one row per report and pattern with assigned exceptions. Unconstrained attributes are null.

    ``exception_rows`` and ``gross`` aggregate the assigned exceptions, counting each row once per report.
    ``lift`` is the pattern's exception rate divided by the baseline rate. Exceptions that match no pattern fall
    into the row where all attributes are null. The ledger has no acquirer or entry mode.
    """
    network_columns = [
        expr("acquirernetworkid AS acquirer"),
        expr("posentrymode AS entry_mode"),
    ]
    matcher = Matcher.of(feeds, settings, network_carry=network_columns)
    matchable_rows = matcher.rows.filter(settings.keys.matchable)
    exception_counts, total_counts = run_concurrently(
        feeds.spark,
        lambda: checkpoint(_count_exception_profiles(matcher)),
        lambda: checkpoint(
            _with_profile(matchable_rows).groupBy("side", "profile").count()
        ),
    )
    candidates = _with_patterns(exception_counts, max_attributes)
    patterns = _score_patterns(
        candidates, _with_patterns(total_counts, max_attributes)
    ).filter(
        f"traits = 0 OR (matching_exceptions >= {min_exceptions} AND lift > 1 AND evidence >= {min_evidence})"
    )
    return (
        skew_aware_join(
            candidates, patterns.drop("traits"), ["report", "side", "pattern"]
        )
        .groupBy("report", "profile", "exception_rows", "gross")
        .agg(expr("max(struct(evidence, traits, pattern, lift)) AS best"))
        .groupBy("report", "best")
        .agg(
            F.sum("exception_rows").alias("exception_rows"),
            sum_money("gross").alias("gross"),
        )
        .select(
            "report",
            "best.pattern.*",
            "exception_rows",
            "gross",
            "best.lift",
            "best.evidence",
        )
    )


def _with_profile(df: DataFrame) -> DataFrame:
    hour = (seconds_since_midnight("local_time") / 3600).cast("int")
    enriched_df = df.withColumns({"hour": hour, "amount_band": expr(_AMOUNT_BAND)})
    return enriched_df.withColumn("profile", struct(*PATTERN_ATTRIBUTES))


def _count_exception_profiles(matcher: Matcher) -> DataFrame:
    """Count reported rows per report and attribute combination. Fee lines are attributed to their settlement."""
    reports_sql = """stack(2, if(side = 'network', 'network_only', 'overposts'), times_listed > 0,
                          'fees', side = 'network' AND times_fee_mismatch > 0) AS (report, is_shown)"""
    return (
        _with_profile(matcher.reported())
        .selectExpr("*", reports_sql)
        .filter("is_shown")
        .groupBy("report", "side", "profile")
        .agg(count("*").alias("exception_rows"), sum_money("abs(total)").alias("gross"))
    )


def _with_patterns(profiles: DataFrame, max_attributes: int) -> DataFrame:
    """Explode each profile into every matching ``pattern``, with ``traits`` as the number of constrained attributes."""
    subsets = (
        subset
        for size in range(max_attributes + 1)
        for subset in combinations(range(len(PATTERN_ATTRIBUTES)), size)
    )
    masks = [sum(1 << bit for bit in subset) for subset in subsets]
    masked_fields = ", ".join(
        f"if(bit_get(mask, {bit}) = 1, profile.{name}, NULL) AS {name}"
        for bit, name in enumerate(PATTERN_ATTRIBUTES)
    )
    non_null_count = " + ".join(
        f"int(pattern.{name} IS NOT NULL)" for name in PATTERN_ATTRIBUTES
    )
    return (
        profiles.withColumn("mask", explode(lit(masks)))
        .selectExpr(
            "* EXCEPT (mask)",
            f"struct({masked_fields}) AS pattern",
            "bit_count(mask) AS traits",
        )
        .filter(f"{non_null_count} = traits")
    )


def _score_patterns(exception_counts: DataFrame, total_counts: DataFrame) -> DataFrame:
    """Compute each pattern's ``lift`` and ``evidence``. The unconstrained pattern provides the baseline rate."""
    pattern_counts = checkpoint(
        null_safe_join(
            exception_counts.groupBy("report", "side", "pattern", "traits").agg(
                F.sum("exception_rows").alias("matching_exceptions")
            ),
            total_counts.groupBy("side", "pattern").agg(
                F.sum("count").alias("matching_rows")
            ),
            ["side", "pattern"],
        )
    )
    # Safe to broadcast: one row for each of the three reports.
    baseline_rates = pattern_counts.filter("traits = 0").selectExpr(
        "report", "matching_exceptions / matching_rows AS usual_rate"
    )
    return (
        null_safe_join(pattern_counts, broadcast(baseline_rates), ["report"])
        .selectExpr("*", "matching_rows * usual_rate AS expected")
        .selectExpr(
            "*",
            "round(matching_exceptions / expected, 4) AS lift",
            f"round({_EVIDENCE}, 4) AS evidence",
        )
    )
