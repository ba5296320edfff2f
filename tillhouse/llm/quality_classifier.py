"""Quality classifier that pools random-indexing word vectors per document and feeds a small calibrated network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.network import Network, fit_network
from tillhouse.llm.random_indexing import N_FEATURES, fit_context_vectors, pool_features
from tillhouse.operators.joins import join_lookup

MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only the words in the text."""

    vectors: np.ndarray
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good quality. Texts are not truncated, and null is treated as empty."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(pool_features(texts, self.vectors))
            )

        return quality(text)

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, preserving duplicates and all columns."""
        return docs.where(self.score() >= min_score)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Fit word vectors on all ``docs`` (``doc_id``, ``text``) and a network on the ``quality`` column of ``labels``.

    The network is trained on the driver, using the pooled features (about 0.5 kB each) of at most ``max_examples``
    labelled documents, sampled by id hash. Null, conflicting and unmatched labels are ignored, and duplicate rows
    count as one example. With no training examples, every score is 0.5. Other columns are ignored.
    """
    vectors = fit_context_vectors(docs)

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return Ragged(
            pool_features(texts, vectors).ravel(),
            N_FEATURES * np.arange(len(texts) + 1),
        ).to_binary()

    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sample = (
        join_lookup(docs.select("doc_id").distinct(), valid_labels, ["doc_id"])
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = Ragged.from_binary(examples["features"], np.float32).values.reshape(
        -1, N_FEATURES
    )
    return QualityClassifier(
        vectors, fit_network(features, examples["quality"].to_numpy())
    )
