"""Table history derived from consecutive full snapshots.

Snapshots are passed as one DataFrame with a ``snapshot_id`` column. A version is a distinct row under null-safe
equality. Rows with a null key are ignored. Each version is shuffled once, with the set of snapshots containing it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.filters import filter_not_null
from tillhouse.sources.snapshots import list_snapshot_ids


def build_change_feed(snapshots: DataFrame, key: str, tracked_col: str) -> DataFrame:
    """Return a change record for each snapshot and key whose set of versions differs from the previous snapshot.

    ``old_value`` and ``new_value`` are the key's maximum ``tracked_col`` values in the two snapshots.
    """
    snapshot_ids = list_snapshot_ids(snapshots)
    index = F.col("index")
    in_previous = _is_in_snapshot(index - 1)
    in_current = _is_in_snapshot(index)
    change_type = (
        F.when(~F.bool_or(in_previous), "added")
        .when(~F.bool_or(in_current), "removed")
        .otherwise("changed")
    )
    return (
        _versions(snapshots, key, snapshot_ids)
        .withColumn(
            "index",
            F.explode(
                F.array_union("held_in", F.transform("held_in", lambda i: i + 1))
            ),
        )
        .where(index.between(1, len(snapshot_ids) - 1))
        .groupBy(index, key)
        .agg(
            F.bool_or(in_previous != in_current).alias("differs"),
            change_type.alias("change_type"),
            F.max(F.when(in_previous, F.col(tracked_col))).alias("old_value"),
            F.max(F.when(in_current, F.col(tracked_col))).alias("new_value"),
        )
        .where("differs")
        .select(
            _id_at(snapshot_ids, index).alias("snapshot_id"),
            key,
            _id_at(snapshot_ids, index - 1).alias("previous_snapshot_id"),
            "change_type",
            "old_value",
            "new_value",
        )
    )


def build_scd2_history(snapshots: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history, with one row per version and run of consecutive snapshots containing it.

    ``valid_to`` is exclusive: it is the first snapshot that no longer contains the version.
    """
    snapshot_ids = list_snapshot_ids(snapshots)
    run_starts = F.filter("held_in", lambda i: ~_is_in_snapshot(i - 1))
    run_ends = F.filter("held_in", lambda i: ~_is_in_snapshot(i + 1))
    return (
        _versions(snapshots, key, snapshot_ids)
        .select(
            "*",
            F.inline(
                F.arrays_zip(run_starts.alias("run_start"), run_ends.alias("run_end"))
            ),
        )
        .withColumn("valid_from", _id_at(snapshot_ids, F.col("run_start")))
        .withColumn("valid_to", _id_at(snapshot_ids, F.col("run_end") + 1))
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop("held_in", "run_start", "run_end")
    )


def detect_snapshot_anomalies(
    snapshots: DataFrame, key: str, max_anomaly_rate: float = 0.001
) -> DataFrame:
    """Count each snapshot's ``keys``, and the keys that lack a version found in both adjacent snapshots.

    Real changes persist, so a key that is ``missing`` or ``altered`` in only one snapshot suggests a bad
    extract. A snapshot whose share of such keys exceeds ``max_anomaly_rate`` is faulty and should not be restored.
    """
    snapshot_ids = list_snapshot_ids(snapshots)
    index = F.col("index")
    expected_indices = F.transform(
        F.filter("held_in", lambda i: _is_in_snapshot(i + 2)), lambda i: i + 1
    )
    is_present = F.col("is_present")
    is_intact = F.col("is_intact")
    return (
        _versions(snapshots, key, snapshot_ids)
        .withColumn("index", F.explode(F.array_union("held_in", expected_indices)))
        .groupBy(index, key)
        .agg(
            F.bool_or(_is_in_snapshot(index)).alias("is_present"),
            F.bool_and(_is_in_snapshot(index)).alias("is_intact"),
        )
        .groupBy(_id_at(snapshot_ids, index).alias("snapshot_id"))
        .agg(
            F.count_if(is_present).alias("keys"),
            F.count_if(~is_present).alias("missing"),
            F.count_if(is_present & ~is_intact).alias("altered"),
            (F.count_if(~is_intact) / F.count("*")).alias("fault_share"),
        )
        .withColumn("is_faulty", F.col("fault_share") > max_anomaly_rate)
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    return (
        signed.groupBy(*new_df.columns)
        .agg(F.sum("_sign").alias("_net"))
        .where("_net != 0")
        .drop("_net")
    )


def _versions(snapshots: DataFrame, key: str, snapshot_ids: Sequence[str]) -> DataFrame:
    index = (F.array_position(_id_array(snapshot_ids), F.col("snapshot_id")) - 1).cast(
        "int"
    )
    return (
        filter_not_null(snapshots, key)
        .groupBy(*[name for name in snapshots.columns if name != "snapshot_id"])
        .agg(F.sort_array(F.collect_set(index)).alias("held_in"))
    )


def _is_in_snapshot(index: Column) -> Column:
    return F.array_contains("held_in", index)


def _id_array(snapshot_ids: Sequence[str]) -> Column:
    return F.array(*map(F.lit, snapshot_ids)).cast("array<string>")


def _id_at(snapshot_ids: Sequence[str], index: Column) -> Column:
    return F.get(_id_array(snapshot_ids), index)
