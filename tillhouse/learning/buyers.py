"""Repeat purchase prediction and RFM buyer segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analyses.customers import filter_attributable, rfm_values
from tillhouse.functions.labels import map_lookup
from tillhouse.learning.logistic import fit_logistic
from tillhouse.operators.reuse import materialize

_BEHAVIOUR_FEATURES = (
    "order_silence",
    "order_days",
    "visit_silence",
    "visits",
    "recent_visits",
)


def score_repeat_purchase(
    orders: DataFrame, sessions: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Predict each existing buyer's probability of ordering again in the ``horizon_days`` starting at ``cutoff``.

    The model trains on features as of ``horizon_days`` earlier, so the labels are fully observed by the cutoff.
    """
    orders = filter_attributable(orders)
    sessions = filter_attributable(sessions)
    score = fit_logistic(
        _build_buyer_features(
            orders, sessions, cutoff - timedelta(horizon_days), horizon_days
        ),
        _BEHAVIOUR_FEATURES,
        "repurchased",
    )
    scored = score(_build_buyer_features(orders, sessions, cutoff, horizon_days))
    return scored.select("user_id", "recency_days", "repurchased", "score")


def segments(orders: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each buyer's RFM values and k-means ``segment``, numbered from 1 in ascending order of spend.

    Features are log-transformed and standardised. K-means is fitted on the distinct points, weighted by buyer
    count. With fewer than ``k`` distinct points, each forms its own segment.
    """
    buyers = rfm_values(orders)
    log_cols = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "frequency", "monetary")
    ]
    stats = buyers.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        ]
    )
    scaled_features = F.array(
        *[
            (col - mean) / std if varies else F.lit(0.0)
            for col, (mean, std, varies) in zip(log_cols, stats.first())
        ]
    )
    points = materialize(
        buyers.groupBy(scaled_features.alias("point"))
        .count()
        .sortWithinPartitions("point")
    )
    if points.isEmpty():
        return buyers.withColumn("segment", F.lit(1).cast("long"))

    # A single outlier can consume a whole k-means|| initialisation step, so use more steps than clusters.
    kmeans = KMeans(
        k=k,
        weightCol="count",
        seed=seed,
        initSteps=k + 1,
        maxIter=50,
        tol=1e-6,
        solver="row",
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector(F.col("point"))))
    spend = [centroid[-1] for centroid in model.clusterCenters()]
    segment_ids = {
        cluster: rank
        for rank, cluster in enumerate(
            sorted(range(len(spend)), key=spend.__getitem__), 1
        )
    }
    clustered = model.transform(
        buyers.withColumn("features", array_to_vector(scaled_features))
    )
    return clustered.select(
        *buyers.columns,
        map_lookup(F.col("prediction"), segment_ids).cast("long").alias("segment")
    )


def _build_buyer_features(
    orders: DataFrame, sessions: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``repurchased`` label for buyers who ordered before ``as_of_date``."""

    def bucketize_log2(value: Column) -> Column:
        """Round ``log2(value + 1)`` to the nearest 0.5, so that similar buyers get identical feature values."""
        return F.rint(F.log2(value + 1) * 2) / 2

    order_date = F.col("order_date")
    prior_order_date = F.when(order_date < as_of_date, order_date)
    buyers = (
        orders.where(order_date < as_of_date + timedelta(horizon_days))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max(prior_order_date))
            .cast("long")
            .alias("recency_days"),
            F.count_distinct(prior_order_date).alias("days_with_orders"),
            F.bool_or(order_date >= as_of_date).alias("repurchased"),
        )
        .where(F.col("recency_days").isNotNull())
    )
    age_days = F.datediff(F.lit(as_of_date), "session_date")
    session_stats = (
        sessions.where(F.col("session_date") < as_of_date)
        .groupBy("user_id")
        .agg(
            F.min(age_days).alias("idle_days"),
            F.count("*").alias("all"),
            F.count_if(age_days <= 90).alias("recent"),
        )
    )
    raw_features = (
        F.col("recency_days"),
        F.col("days_with_orders"),
        F.least("idle_days", "recency_days"),
        F.zeroifnull("all"),
        F.zeroifnull("recent"),
    )
    return buyers.join(session_stats, "user_id", "left").withColumns(
        dict(zip(_BEHAVIOUR_FEATURES, map(bucketize_log2, raw_features)))
    )
