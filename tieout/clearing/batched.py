"""Match settlements that appear unposted because their posting was already batched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from tieout.functions.keys import DAY_KEY, EXACT_KEY
from tieout.operators.groups import skew_aware_join
from tieout.operators.normalize import project_ledger_match_columns
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint


def get_batched_postings(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return postings excluded from matching only because they are batched, projected to the match columns."""
    return project_ledger_match_columns(
        ledger.filter("batchnumber <> 0 AND total <> 0"), settings, ["batchnumber"]
    )


def match_batched_postings(
    open_items: DataFrame, ledger: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join open settlements to batched postings on the exact key, returning the first match and candidate count."""
    join_keys = (*DAY_KEY, *EXACT_KEY)
    batched = (
        get_batched_postings(ledger, settings)
        .groupBy(*join_keys)
        .agg(
            F.min("row_id").alias("ledger_row_id"),
            min_by("batchnumber", "row_id").alias("batchnumber"),
            count("*").alias("candidates"),
        )
    )
    settlements = checkpoint(
        open_items.filter("side = 'network'").select("row_id", *join_keys)
    )
    return skew_aware_join(settlements, batched, join_keys).selectExpr(
        "row_id AS network_row_id",
        "ledger_row_id",
        "business_date",
        "batchnumber",
        "total",
        "candidates",
    )
