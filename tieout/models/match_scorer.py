"""Train and apply a classifier that predicts whether a settlement and a posting match, using analyst labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, datediff, struct, when

from tieout.feeds import Feeds
from tieout.functions.dates import seconds_since_midnight
from tieout.functions.text import clean_merchant_name
from tieout.models.classifier import fit_classifier, with_score
from tieout.operators.dedup import dedup_keep_last
from tieout.operators.frames import BROADCAST_ROWS
from tieout.operators.groups import detect_skew
from tieout.operators.normalize import (
    project_ledger_match_columns,
    project_network_match_columns,
)
from tieout.schemas import SIDES
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint

_PAIR_KEY = ("network_row_id", "ledger_row_id")
_TEST_DAYS = 7


def _bucketize_sql(value_expr: str, *upper_bounds: float) -> str:
    """Build a SQL expression that buckets a value by the first upper bound it does not exceed."""
    when_clauses = " ".join(
        f"WHEN {value_expr} <= {bound} THEN '{bound}'" for bound in upper_bounds
    )
    return f"CASE {when_clauses} WHEN {value_expr} IS NOT NULL THEN 'more' END"


# Pairwise similarity features. A comparison with null yields null, which is neither agreement nor disagreement.
_COMPARISON_FEATURES = {
    "stan": "if(network.stan RLIKE '^0*$', NULL, network.stan = ledger.stan)",
    "stan_in_retrieval_number": "endswith(ledger.retrievalreferencenumber, nullif(network.stan, ''))",
    "card": "network.last_four = ledger.last_four",
    "program": "network.program = ledger.program",
    "direction": "sign(network.total) = sign(ledger.total)",
    "base_amount": _bucketize_sql(
        "abs(try_divide(double(ledger.base_amount), abs(network.base_amount)) - 1)",
        0,
        0.01,
        0.3,
    ),
    "clock": _bucketize_sql("abs(network_seconds - ledger_seconds)", 0, 5, 60, 600),
    "clock_in_another_zone": "(network_seconds - ledger_seconds) % 3600 = 0",
    "days_late": _bucketize_sql(
        "datediff(ledger.business_date, network.business_date)", -2, -1, 0, 3, 9
    ),
    "merchant": _bucketize_sql(
        "try_divide(levenshtein(network_name, ledger_name), greatest(length(network_name), length(ledger_name)))",
        0,
        0.2,
        0.5,
    ),
}


def fit_match_scorer(
    reviews: DataFrame, feeds: Feeds, model_path: str, settings: Settings = DEFAULTS
) -> None:
    """Train the production model on each pair's latest label and save it to the new directory ``model_path``."""
    _fit_and_save(_build_labelled_examples(reviews, feeds, settings), model_path)


def learn_match_scorer(
    reviews: DataFrame, feeds: Feeds, model_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train an evaluation model, save it to the new directory ``model_path``, and score all reviewed pairs.

    Pairs whose settlement falls in the feed's last week form the 'test' ``fold`` and are held out from training.
    """
    max_date = feeds.network.select(F.max("business_date")).scalar()
    fold = when(
        datediff(max_date, "network.business_date") < _TEST_DAYS, "test"
    ).otherwise("train")
    examples = _build_labelled_examples(reviews, feeds, settings).withColumn(
        "fold", fold
    )
    examples = checkpoint(
        examples.select(*_PAIR_KEY, "fold", "is_match", *_COMPARISON_FEATURES)
    )

    _fit_and_save(examples.filter("fold = 'train'"), model_path)
    return with_score(PipelineModel.load(model_path), examples).drop(
        *_COMPARISON_FEATURES
    )


def score_pairs(
    pairs: DataFrame, feeds: Feeds, model_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a saved model's ``score`` to pairs of ``network_row_id`` and ``ledger_row_id``, such as proposed matches.

    Like reviews, pairs reference rows by id only, so the feeds' row ids must be unique across all days.
    """
    nested_pairs = pairs.select(*_PAIR_KEY, struct("*").alias("given"))
    return with_score(
        PipelineModel.load(model_path),
        _with_comparison_features(nested_pairs, feeds, settings),
    ).select("given.*", "score")


def _build_labelled_examples(
    reviews: DataFrame, feeds: Feeds, settings: Settings
) -> DataFrame:
    labels = reviews.filter("is_match IS NOT NULL").select(
        *_PAIR_KEY, "is_match", "reviewed_at", "review_id"
    )
    return _with_comparison_features(
        dedup_keep_last(labels, _PAIR_KEY, ["reviewed_at", "review_id"]),
        feeds,
        settings,
    )


def _fit_and_save(examples: DataFrame, model_path: str) -> None:
    fit_classifier(examples, list(_COMPARISON_FEATURES), "is_match", penalty=1.0).save(
        model_path
    )


def _with_comparison_features(
    pairs: DataFrame, feeds: Feeds, settings: Settings
) -> DataFrame:
    network = project_network_match_columns(feeds.network, settings)
    ledger = project_ledger_match_columns(
        feeds.ledger, settings, ["retrievalreferencenumber"]
    )
    pairs = input_pairs = checkpoint(pairs)
    can_broadcast = input_pairs.count() <= BROADCAST_ROWS
    groupings = detect_skew(input_pairs, *([id_col] for id_col in _PAIR_KEY))
    for side, feed, id_col, grouping in zip(
        SIDES, (network, ledger), _PAIR_KEY, groupings, strict=True
    ):
        side_df = feed.selectExpr(f"row_id AS {id_col}", f"struct(*) AS {side}")
        if can_broadcast:
            # Prefilter with a broadcast semi join to avoid shuffling the entire feed.
            side_df = side_df.join(
                broadcast(input_pairs.select(id_col)), id_col, "left_semi"
            )
        pairs = grouping.join(pairs, side_df).withColumns(
            {
                f"{side}_seconds": seconds_since_midnight(f"{side}.local_time"),
                f"{side}_name": clean_merchant_name(f"{side}.merchant"),
            }
        )
    return pairs.selectExpr(
        "*",
        *(
            f"{comparison} AS {name}"
            for name, comparison in _COMPARISON_FEATURES.items()
        ),
    )
