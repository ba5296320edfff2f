"""Add-on product recommendations for orders."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analyses.products import filter_cross_sell_items
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.reuse import materialize


def recommend_add_ons(
    orders: DataFrame,
    items: DataFrame,
    cutoff: date,
    top_k: int = 3,
    half_life_days: float = 180,
    prior_weight: float = 20,
) -> DataFrame:
    """Recommend the ``top_k`` add-ons for each order on or after ``cutoff``, based on orders before it.

    Products are ranked by co-occurrence with the order's primary product. Counts decay exponentially with order
    age so that new products can catch up. Each primary product is smoothed with ``prior_weight`` pseudo-orders
    distributed by global add-on popularity, which stabilises the ranking for rare and unseen primary products.
    """
    unique_orders = materialize(
        filter_not_null(orders, "order_id", "created_at")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.min("primary_product_id").alias("primary_id"),
        )
        # Use a string join key with a sentinel, so that orders with a null primary product still match.
        .withColumn(
            "primary", F.coalesce(F.col("primary_id").cast("string"), F.lit("none"))
        )
    )
    decay_weight = F.pow(0.5, F.datediff(F.lit(cutoff), "order_date") / half_life_days)
    cooccurrences = materialize(
        unique_orders.where(F.col("order_date") < cutoff)
        .join(
            filter_cross_sell_items(items)
            .select("order_id", "product_id")
            .dropna()
            .distinct(),
            "order_id",
        )
        .where(~F.col("product_id").eqNullSafe(F.col("primary_id")))
        .groupBy("primary", "product_id")
        .agg(F.sum(decay_weight).alias("together"))
    )
    popularity = cooccurrences.groupBy("product_id").agg(
        F.sum("together").alias("overall")
    )
    new_orders = unique_orders.where(F.col("order_date") >= cutoff)

    # Among products that never co-occur with a primary product, only the most popular can reach the top k.
    # Take one extra, since one of them may be the primary product itself.
    top_products = popularity.orderBy(F.desc("overall"), "product_id").limit(top_k + 1)
    top_product_ids = F.array(
        *[F.lit(row.product_id) for row in top_products.collect()]
    ).cast("array<bigint>")
    fallbacks = (
        new_orders.select("primary")
        .distinct()
        .withColumn("product_id", F.explode(top_product_ids))
    )
    prior = prior_weight * F.try_divide(
        "overall", cooccurrences.agg(F.sum("together")).scalar()
    )
    rank_window = Window.partitionBy("primary").orderBy(F.desc("merit"), "product_id")
    recommendations = (
        union_by_name(
            [
                cooccurrences,
                fallbacks.where(F.col("product_id").cast("string") != F.col("primary")),
            ]
        )
        .groupBy("primary", "product_id")
        .agg(F.zeroifnull(F.max("together")).alias("together"))
        .join(popularity, "product_id")
        .withColumn("merit", F.col("together") + prior)
        .withColumn("slot", F.row_number().over(rank_window))
        .where(F.col("slot") <= top_k)
        .groupBy("primary")
        .agg(
            F.collect_list(
                F.struct(F.col("slot").cast("long").alias("slot"), "product_id")
            ).alias("offers")
        )
    )
    return join_lookup(new_orders, recommendations, ["primary"]).select(
        "order_id", F.inline("offers")
    )
