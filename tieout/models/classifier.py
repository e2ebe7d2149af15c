"""A logistic regression over named features, shared by the scoring models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import create_small_df, union_by_name
from tieout.workspace import checkpoint

_HASHED_FEATURES = 1 << 14
_MAX_ITERATIONS = 40
# Task completion order is nondeterministic, so fits on the same data differ in their least significant bits.
_SCORE_DECIMALS = 6


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float
) -> PipelineModel:
    """Train a binary classifier. String and boolean features are categorical, and null features are ignored.

    Feature hashing keeps the model size fixed regardless of cardinality. One featureless example per class is
    added, so that fitting succeeds even if the input is empty or contains only one class.
    """
    prior = create_small_df(examples.sparkSession, [(0.0,), (1.0,)], "label double")
    training_df = checkpoint(
        union_by_name(
            examples.selectExpr(*features, f"double({label}) AS label"), prior
        )
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    # A fixed total L2 penalty is a Gaussian prior on each coefficient; its effect shrinks as the data grows.
    regression = LogisticRegression(
        regParam=penalty / training_df.count(),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(training_df))])


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that the label is true."""
    probability = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias("score"))
