"""Predict which unposted settlements will clear without intervention, so that analysts can prioritize the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from tieout.clearing.late import pair_across_days
from tieout.feeds import Feeds
from tieout.functions.dates import seconds_since_midnight
from tieout.models.classifier import fit_classifier, with_score
from tieout.operators.matcher import Matcher
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint

_TEST_DAYS = 7
_CATEGORICAL_COLUMNS = ("acquirernetworkid", "posentrymode", "transactiontype")

# Postings after a cut-off time roll over to the next day. Hourly step features let the model learn the cut-off.
_FEATURES = {
    **{name: f"network.{name}" for name in _CATEGORICAL_COLUMNS},
    **{
        f"from_hour_{hour}": f"double(seconds >= {hour * 3600})"
        for hour in range(1, 24)
    },
    "has_fee": "double(network.fee <> 0)",
}


def predict_late_posting(
    feeds: Feeds, settings: Settings = DEFAULTS, within_days: int = 3
) -> DataFrame:
    """Return each unmatched settlement's ``score``, the probability that it posts within ``within_days``.

    The most recent settlements have no known outcome yet and form the 'pending' ``fold``. The preceding week
    is held out as 'test', and the model is trained on the rest, using only the settlement's own attributes.
    """
    open_items = Matcher.of(
        feeds, settings, network_carry=_CATEGORICAL_COLUMNS
    ).open_items()
    days_late = "datediff(ledger.business_date, network.business_date)"
    examples = checkpoint(
        pair_across_days(open_items, "fee", *_CATEGORICAL_COLUMNS)
        .filter("network IS NOT NULL")
        .withColumns(
            {
                "age": datediff(feeds.latest_day(), "network.business_date"),
                "seconds": seconds_since_midnight("local_time"),
            }
        )
        .selectExpr(
            "network.row_id",
            "network.business_date",
            f"""CASE WHEN age < {within_days} THEN 'pending'
                     WHEN age < {within_days + _TEST_DAYS} THEN 'test'
                     ELSE 'train' END AS fold""",
            f"if(age < {within_days}, NULL, coalesce({days_late} BETWEEN 1 AND {within_days}, false)) AS cleared",
            *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
        )
    )
    model = fit_classifier(
        examples.filter("fold = 'train'"), list(_FEATURES), "cleared", penalty=4.0
    )
    return with_score(model, examples).drop(*_FEATURES)
