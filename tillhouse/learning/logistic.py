"""Weighted logistic regression on pre-aggregated training examples.

The shop's features are categorical or low-cardinality numeric, so billions of examples aggregate to a few
distinct rows. The source tables are scanned once; the optimiser iterates over those rows, weighted by count.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.reuse import materialize

Scorer = Callable[[DataFrame], DataFrame]


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    prior_sd: float = 0.5,
    weight: str | None = None,
) -> Scorer:
    """Fit a model for ``label`` and return a function that adds the predicted probability as a ``score`` column.

    String features are categorical; null or unseen values have no effect. Each coefficient has a normal prior
    with standard deviation ``prior_sd``, which shrinks rare categories towards zero. If either class is missing
    from the training data, no model is fitted and every row is scored with the smoothed base rate.
    """
    count = F.sum(weight) if weight else F.count("*")
    grouped = train_df.groupBy(
        *feature_cols, F.col(label).cast("double").alias("label")
    ).agg(count.alias("examples"))
    grouped = materialize(grouped.sortWithinPartitions(*feature_cols, "label"))
    total, positives = (
        grouped.agg(F.sum("examples"), F.sum(F.col("examples") * F.col("label")))
        .fillna(0)
        .first()
    )
    if positives in (0, total):
        return lambda df: df.withColumn("score", F.lit((positives + 1) / (total + 2)))

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="examples",
        regParam=1 / (prior_sd**2 * total),
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(hasher.transform(grouped))

    def score(df: DataFrame) -> DataFrame:
        probability = vector_to_array(F.col("probability"))[1]
        return model.transform(hasher.transform(df)).select(
            *df.columns, probability.alias("score")
        )

    return score
