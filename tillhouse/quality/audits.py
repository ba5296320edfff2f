"""Audits of what the source database doesn't enforce: primary keys, referential integrity and freshness."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.casts import safe_cast
from tillhouse.functions.times import whole_seconds_between
from tillhouse.operators.distinct import find_duplicate_candidates
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.joins import join_lookup, full_outer_join, union_by_name
from tillhouse.operators.ordering import with_preceding_aggregate
from tillhouse.operators.reports import create_literal_df
from tillhouse.operators.reuse import materialize
from tillhouse.schemas import SESSION_ID, TIME
from tillhouse.session import run_concurrently, get_session

# (child table, foreign key column, parent table). Each foreign key references the parent's first column.
FOREIGN_KEYS = (
    ("website_pageviews", SESSION_ID, "website_sessions"),
    ("shop_orders", SESSION_ID, "website_sessions"),
    ("shop_orders", "primary_product_id", "products"),
    ("order_items", "product_id", "products"),
    ("order_items", "order_id", "shop_orders"),
    ("order_item_refunds", "order_id", "shop_orders"),
    ("order_item_refunds", "order_item_id", "order_items"),
)

_ARRIVAL_COLUMNS = ("table_name", "id", "time")
_BLOCK_KEY = ("block", "table_name")


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null keys, duplicate keys, keys with conflicting rows and exact duplicate rows in each table.

    A row with a unique key cannot be a duplicate or a conflict, so most rows skip the full-row comparison.
    """

    def audit_table(table: str) -> DataFrame:
        df = tables[table]
        key = df.columns[0]
        has_key = F.col(key).isNotNull()
        candidate_counts = (
            union_by_name([find_duplicate_candidates(df, key), df.where(~has_key)])
            .groupBy(*df.columns)
            .agg(F.count("*").alias("copies"))
            .groupBy(key)
            .agg(F.sum("copies").alias("key_rows"), F.count("*").alias("variants"))
        )
        return union_by_name(
            [candidate_counts, df.agg(F.count("*").alias("all_rows"))]
        ).agg(
            F.lit(table).alias("table_name"),
            F.sum("all_rows").alias("row_count"),
            F.sum(F.when(~has_key, F.col("key_rows"))).alias("null_key_rows"),
            (F.sum("all_rows") - F.zeroifnull(F.sum("key_rows")) + F.count(key)).alias(
                "distinct_keys"
            ),
            F.count_if(has_key & (F.col("key_rows") > 1)).alias("repeated_keys"),
            F.count_if(has_key & (F.col("variants") > 1)).alias("conflicting_keys"),
            F.sum(F.col("key_rows") - F.col("variants")).alias("surplus_copies"),
        )

    return union_by_name(
        run_concurrently(get_session(tables), audit_table, tables)
    ).fillna(0)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the child rows with a null key and the orphaned rows whose parent is missing."""

    def audit_relationship(child: str, foreign_key: str, parent: str) -> DataFrame:
        parent_keys = (
            tables[parent]
            .select(F.col(tables[parent].columns[0]).alias("parent_key"))
            .distinct()
        )
        is_orphan = F.col(foreign_key).isNotNull() & F.col("parent_key").isNull()
        return (
            tables[child]
            .groupBy(foreign_key)
            .agg(F.count("*").alias("uses"))
            .join(parent_keys, F.col(foreign_key) == F.col("parent_key"), "left")
            .agg(
                F.lit(child).alias("child_table"),
                F.lit(foreign_key).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.sum("uses").alias("child_rows"),
                F.sum(F.when(F.col(foreign_key).isNull(), F.col("uses"))).alias(
                    "null_rows"
                ),
                F.sum(F.when(is_orphan, F.col("uses"))).alias("orphan_rows"),
                F.count_if(is_orphan).alias("orphan_keys"),
            )
        )

    return union_by_name(
        audit_relationship(*relationship) for relationship in FOREIGN_KEYS
    ).fillna(0)


def audit_freshness(
    tables: Mapping[str, DataFrame], late_seconds: int = 3600, block_bits: int = 14
) -> DataFrame:
    """Report each table's time range, missing days and late-arriving rows.

    Ids define arrival order. A row's delay is how far its timestamp lags the latest timestamp of any smaller id.
    To avoid a global sort, ids are bucketed into blocks, and a small summary supplies each block's starting high watermark.
    """
    arrivals = union_by_name(
        df.select(
            F.lit(table), df.columns[0], safe_cast(df.schema["created_at"], TIME)
        ).toDF(*_ARRIVAL_COLUMNS)
        for table, df in tables.items()
    ).withColumn("block", F.shiftright("id", block_bits))
    summary = materialize(
        arrivals.groupBy(*_BLOCK_KEY, F.col("time").cast("date").alias("day")).agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
    )
    coverage = summary.groupBy("table_name").agg(
        F.sum(F.when(F.col("day").isNull(), F.col("row_count"))).alias("undated_rows"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        (F.datediff(F.max("day"), F.min("day")) + 1 - F.count_distinct("day")).alias(
            "missing_days"
        ),
    )
    delay = F.greatest(whole_seconds_between("time", "clock"), F.lit(0))
    lateness = (
        _with_high_watermark(arrivals, summary, 2**block_bits)
        .groupBy("table_name")
        .agg(
            F.count_if(delay > late_seconds).alias("late_rows"),
            F.max(delay).alias("max_late_seconds"),
        )
    )
    table_names_df = create_literal_df(
        get_session(tables), [(table,) for table in tables], "table_name string"
    )
    return full_outer_join(["table_name"], table_names_df, coverage, lateness).fillna(0)


def _with_high_watermark(
    arrivals: DataFrame, summary: DataFrame, block_size: int
) -> DataFrame:
    """Add ``clock``, the latest timestamp among the table's smaller ids, to each row with an id and a timestamp."""
    blocks = (
        filter_not_null(summary, "block")
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.max("last_at").alias("peak"),
            (F.sum("row_count") > 4 * block_size).alias("is_crowded"),
        )
    )
    blocks = materialize(
        with_preceding_aggregate(blocks, ["table_name"], "block", "peak", F.max)
    )
    regular_df, skewed_df = (
        join_lookup(
            arrivals.dropna(),
            blocks.where(predicate).select(*_BLOCK_KEY, "preceding"),
            _BLOCK_KEY,
        )
        for predicate in ("NOT is_crowded", "is_crowded")
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(F.pmod("id", block_size))
    watermark = F.greatest(
        "preceding",
        F.max("time").over(block_window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    # A skewed block contains a heavily duplicated id, so aggregate to one row per id before sorting.
    skewed_watermarks = (
        skewed_df.groupBy(*_BLOCK_KEY, "preceding", "id")
        .agg(F.max("time").alias("time"))
        .select("table_name", "id", watermark.alias("clock"))
    )
    return union_by_name(
        [
            regular_df.withColumn("clock", watermark),
            join_lookup(arrivals, skewed_watermarks, ["table_name", "id"]),
        ]
    )
