"""Carry each day's uncleared rows into the following days' matching, until they clear or expire."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from tieout.feeds import Feeds
from tieout.functions.keys import EXACT_KEY, RELAXED_KEY, REVERSAL_KEY
from tieout.functions.money import cents
from tieout.operators.cascade import match_cascade
from tieout.operators.frames import distinct_values, union_by_name
from tieout.operators.groups import GroupOperations, detect_key_skew, skew_aware_join
from tieout.operators.normalize import NET_CONTRIBUTION, normalize_feeds
from tieout.schemas import MONEY
from tieout.settings import DEFAULTS, Settings
from tieout.sources.partitioned import PartitionedTable
from tieout.workspace import checkpoint, scratch_table

CARRY_DAYS = 5

_ITEM_SCHEMA = {
    "side": "string",
    "row_id": "bigint",
    "business_date": "date",
    **dict.fromkeys(REVERSAL_KEY, "string"),
    "total": MONEY,
}
# Duplicate rows always clear together, so they are aggregated and processed as one group.
_ITEM_GROUP_KEY = ("side", "business_date", *EXACT_KEY)
_DAYS_PER_JOB = 7

# The cascade's passes, as (extra grouping columns within a card and trace number, sides to clear).
_PASSES = (
    (("local_time", "total"), ("network", "ledger")),
    ((), ("network", "ledger")),
    (("local_time",), ("ledger",)),
)


def carry_forward_open_items(
    residual: DataFrame, first_day: date, last_day: date, carry_days: int = CARRY_DAYS
) -> DataFrame:
    """Run the cascade for each date in a range, over all rows that are still open and have not expired.

    ``residual`` holds the rows left uncleared by each day's own cascade. Each is returned with a ``status``:
    'cleared', with the date in ``cleared_on``; 'open' if a later day may still clear it; otherwise 'expired'.

    Days depend on each other, but every pass groups within a card and trace number. A whole week of passes
    therefore shares one shuffle and one sort, and only the rows still open are carried into the next week.
    """
    rows = checkpoint(residual.select(*_ITEM_SCHEMA))
    item_groups = rows.groupBy(*_ITEM_GROUP_KEY).agg(
        F.sum(cents(NET_CONTRIBUTION)).alias("share"), expr("date(NULL) AS cleared_on")
    )
    item_groups = scratch_table(item_groups)
    days = _get_active_days(
        distinct_values(item_groups, "business_date"), first_day, last_day, carry_days
    )
    grouping = detect_key_skew(item_groups, RELAXED_KEY)

    cleared = [item_groups.limit(0)]
    carried = item_groups.filter(col("business_date") < first_day)
    for start in range(0, len(days), _DAYS_PER_JOB):
        batch_days = days[start : start + _DAYS_PER_JOB]
        unexpired = carried.filter(
            f"datediff(DATE '{batch_days[0]}', business_date) <= {carry_days}"
        )
        pool = union_by_name(
            unexpired,
            item_groups.filter(
                col("business_date").between(batch_days[0], batch_days[-1])
            ),
        )
        pool = scratch_table(
            grouping.apply(
                pool, partial(_run_passes, days=batch_days, carry_days=carry_days)
            )
        )
        cleared.append(pool.filter("cleared_on IS NOT NULL"))
        carried = pool.filter("cleared_on IS NULL")

    has_expired = expr(f"datediff(DATE '{last_day}', business_date) >= {carry_days}")
    status = (
        when(isnotnull("cleared_on"), "cleared")
        .when(has_expired, "expired")
        .otherwise("open")
    )
    return skew_aware_join(
        rows, union_by_name(*cleared), _ITEM_GROUP_KEY, "left"
    ).select(*_ITEM_SCHEMA, status.alias("status"), "cleared_on")


def _get_active_days(
    business_dates: Iterable[date], first_day: date, last_day: date, carry_days: int
) -> list[date]:
    active_ordinals = {
        business_date.toordinal() + age
        for business_date in business_dates
        for age in range(carry_days + 1)
    }
    return [
        date.fromordinal(day)
        for day in sorted(active_ordinals)
        if first_day.toordinal() <= day <= last_day.toordinal()
    ]


def _run_passes(
    pool: DataFrame, groups: GroupOperations, days: Sequence[date], carry_days: int
) -> DataFrame:
    for day in days:
        is_open = f"cleared_on IS NULL AND datediff(DATE '{day}', business_date) BETWEEN 0 AND {carry_days}"
        for extra_keys, sides in _PASSES:
            is_eligible = f"{is_open} AND side IN ({', '.join(map(repr, sides))})"
            pool = pool.selectExpr("*", f"if({is_eligible}, share, NULL) AS stake")
            pool = groups.attach(pool, *extra_keys, net="sum(stake)").selectExpr(
                "* EXCEPT (cleared_on, stake, net)",
                f"if(stake IS NOT NULL AND net = 0, DATE '{day}', cleared_on) AS cleared_on",
            )
    return pool


class OpenItemStore:
    """Stores each run's results, partitioned by the run's last day, so that the next run can resume from them."""

    def __init__(self, spark: SparkSession, path: str, carry_days: int = CARRY_DAYS):
        schema = {
            "as_of": "date",
            **_ITEM_SCHEMA,
            "status": "string",
            "cleared_on": "date",
        }
        self._table = PartitionedTable(spark, path, schema, ["as_of"])
        self._carry_days = carry_days

    def outcome_at(self, day: date) -> DataFrame:
        """Return the rows of the run that ended on ``day``, each with its ``status``."""
        return self._table.read([day]).drop("as_of")

    def advance(
        self,
        feeds: Feeds,
        first_day: date,
        last_day: date,
        settings: Settings = DEFAULTS,
    ) -> DataFrame:
        """Match a date range and carry its uncleared rows forward. Idempotent.

        Any gap between the end of the previous run and the start of the range is backfilled.
        """
        run_end_dates = map(date.fromisoformat, self._table.partitions())
        first_day = max(
            (end + timedelta(1) for end in run_end_dates if end < first_day),
            default=first_day,
        )
        rows = normalize_feeds(feeds.between(first_day, last_day), settings)
        return self.carry(match_cascade(rows, settings.keys), first_day, last_day)

    def carry(self, residual: DataFrame, first_day: date, last_day: date) -> DataFrame:
        """Carry forward a range's uncleared rows, plus those left open by the run that ended the day before."""
        still_open = self.outcome_at(first_day - timedelta(1)).filter("status = 'open'")
        pool = union_by_name(
            residual.select(*_ITEM_SCHEMA), still_open.select(*_ITEM_SCHEMA)
        )
        outcome = carry_forward_open_items(pool, first_day, last_day, self._carry_days)
        self._table.replace(
            outcome.withColumn("as_of", lit(last_day)), [last_day], grouped=True
        )
        return self.outcome_at(last_day)
