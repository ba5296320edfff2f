"""An exact metric-space self-join, based on Quickjoin (Jacox and Samet, 2008) and MRSimJoin (Silva and Reed, 2012).

A region that is too large for one task is partitioned into Voronoi cells around pivots. Each cell becomes a region, as
does each pair of cells, restricted to the texts of either that lie in the other's window. This repeats until every
region fits in a task. Near-duplicates fall into the same cell regardless of the pivots, so large cells are salted into
blocks to guarantee that regions shrink.

Two rows in a region are compared only if their ``tags`` are disjoint. This ensures that every pair is evaluated exactly
once, no matter how often its texts are replicated.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Ragged, group_indices
from tillhouse.llm.frames import hash_partition_id, estimate_num_partitions
from tillhouse.llm.jaccard_space import (
    find_similar_pairs,
    assign_voronoi_cells,
    label_connected_components,
    intersection_sizes,
)
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.reuse import stored

LEAF_TEXTS = 1024
# Minimum load per text, in shingles. This bounds both the number of texts and the number of shingles in a leaf.
TEXT_LOAD = 2048
MIN_LEAF_TEXTS = 8
MAX_PIVOTS = 16
MAX_BLOCKS = 32

# Row kinds within a cell. Core rows all match each other and guest rows all share a tag, so pairs within either group
# need no comparison.
_OPEN, _CORE, _GUEST = range(3)
_MEMBER_COLUMNS = ("key", "copies", "load")


def join_regions(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    leaf_texts: int = LEAF_TEXTS,
) -> DataFrame:
    """Run a similarity self-join within each region, returning ``(key, partner, n_links)`` rows.

    ``members`` has columns ``region``, ``key``, ``tags``, ``n_shingles`` and ``copies``. ``shingle_sets`` maps each
    ``key`` to its ``shingles``. The key-partner pairs have the same connected components as the full similarity graph,
    without listing every edge. A key's ``n_links`` values sum to the total ``copies`` of the texts that it matches.
    """
    if leaf_texts < MIN_LEAF_TEXTS:
        raise ValueError(f"leaf_texts must be at least {MIN_LEAF_TEXTS}")
    leaf_load = leaf_texts * TEXT_LOAD
    load = F.least(
        F.greatest("n_shingles", F.lit(TEXT_LOAD)), F.lit(leaf_load // MIN_LEAF_TEXTS)
    )
    members = members.withColumn("load", load).select(
        "region", "tags", *_MEMBER_COLUMNS
    )
    leaves, links = [], []
    while True:
        members = stored(_with_region_sizes(stored(members)))
        leaves.append(members.where(F.col("region_load") <= leaf_load))
        oversized = members.where(F.col("region_load") > leaf_load)
        if oversized.isEmpty():
            return union_by_name(
                [
                    *links,
                    _join_leaves(
                        union_by_name(leaves), shingle_sets, threshold, leaf_load
                    ),
                ]
            )
        assignments = stored(
            _assign_cells(oversized, shingle_sets, float(1 - threshold), leaf_load)
        )
        links.append(_link_cores(assignments))
        members = _split_into_subregions(assignments, leaf_load)


def _with_region_sizes(members: DataFrame) -> DataFrame:
    """Add ``region_load`` and ``guest``, and drop regions that have no pairs to evaluate."""
    tag = F.explode(F.array_append("tags", F.lit(None).cast("long"))).alias("tag")
    by_tag = members.select("region", "load", tag).groupBy("region", "tag")
    tag_frequency = F.when(F.col("tag").isNotNull(), F.struct("texts", "tag"))
    regions = (
        by_tag.agg(F.count("*").alias("texts"), F.sum("load").alias("load"))
        .groupBy("region")
        .agg(
            F.max("texts").alias("texts"),
            F.max("load").alias("region_load"),
            F.max(tag_frequency).alias("common"),
        )
        .where(F.col("texts") > F.coalesce("common.texts", F.lit(1)))
    )
    joined = join_lookup(
        members, regions.select("region", "region_load", "common.tag"), ["region"]
    )
    return joined.withColumn(
        "guest", F.array_contains("tags", F.col("tag")).eqNullSafe(True)
    ).drop("tag")


def _assign_cells(
    oversized: DataFrame, shingle_sets: DataFrame, radius: float, leaf_load: int
) -> DataFrame:
    """Add ``cell``, ``window`` and ``kind``. Each region is processed in slices, with its pivots replicated to each."""
    n_slices = F.ceil(F.col("region_load") / leaf_load)
    buckets = oversized.groupBy(
        "region",
        "region_load",
        hash_partition_id(F.least(2 * n_slices, F.lit(MAX_PIVOTS)), "region", "key"),
    )
    pivot_keys = buckets.agg(F.min_by("key", F.xxhash64("key", "region")).alias("key"))
    slice_ids = F.explode(F.sequence(F.lit(0), n_slices - 1))
    # Rename the pivot columns to disambiguate them from those of the rows they were sampled from.
    pivots = pivot_keys.join(shingle_sets, "key").select(
        "region", slice_ids, "key", "shingles"
    )
    pivots = pivots.toDF("pivot_region", "pivot_slice", "pivot_key", "pivot_shingles")
    sliced = oversized.join(shingle_sets, "key").withColumn(
        "slice", hash_partition_id(n_slices, "key")
    )
    columns = oversized.columns

    def assign_slice_cells(rows: pa.Table, slice_pivots: pa.Table) -> pa.Table:
        assignment = assign_voronoi_cells(
            _decode_shingle_sets(rows["shingles"]),
            _decode_shingle_sets(slice_pivots.sort_by("pivot_key")["pivot_shingles"]),
            radius,
        )
        return pa.table({name: rows[name] for name in columns} | vars(assignment))

    cogrouped = sliced.groupBy("region", "slice").cogroup(
        pivots.groupBy("pivot_region", "pivot_slice")
    )
    fields = ", ".join(f"{name} {dtype}" for name, dtype in oversized.dtypes)
    assignments = cogrouped.applyInArrow(
        assign_slice_cells, f"{fields}, cell long, central boolean, window long"
    )
    # Only untagged rows can belong to a core, because every pair in a core is counted at this level.
    kind = (
        F.when(F.col("guest"), _GUEST)
        .when(F.col("central") & (F.size("tags") == 0), _CORE)
        .otherwise(_OPEN)
    )
    return assignments.withColumn("kind", kind).drop("guest", "central")


def _link_cores(assignments: DataFrame) -> DataFrame:
    core_rows = assignments.where(F.col("kind") == _CORE)
    cores = core_rows.groupBy("region", "cell").agg(
        F.min("key").alias("partner"), F.sum("copies").alias("in_core")
    )
    linked = join_lookup(core_rows, cores, ["region", "cell"])
    return linked.select(
        "key", "partner", (F.col("in_core") - F.col("copies")).alias("n_links")
    )


def _split_into_subregions(assignments: DataFrame, leaf_load: int) -> DataFrame:
    """Replicate each row to one subregion per block, including its own, that may contain a match not yet evaluated."""
    block_load = F.greatest(F.lit(0.4 * leaf_load), F.col("region_load") / MAX_BLOCKS)
    region_blocks = (
        assignments.groupBy("region", "region_load", "cell", "kind")
        .agg(F.sum("load").alias("load"))
        .withColumn(
            "salt",
            F.explode(F.sequence(F.lit(0), F.ceil(F.col("load") / block_load) - 1)),
        )
        .groupBy("region")
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "kind", "salt"))).alias(
                "blocks"
            )
        )
    )

    def matches_cell_and_kind(block: Column) -> Column:
        return (block["cell"] == F.col("cell")) & (block["kind"] == F.col("kind"))

    def needs_comparison(block: Column) -> Column:
        both_guests = (block["kind"] == _GUEST) & (F.col("kind") == _GUEST)
        same_core = matches_cell_and_kind(block) & (F.col("kind") == _CORE)
        return (
            (F.getbit("window", block["cell"].cast("int")) == 1)
            & ~both_guests
            & ~same_core
        )

    eligible_blocks = F.filter("blocks", matches_cell_and_kind)
    block_pairs = (
        join_lookup(assignments, region_blocks, ["region"])
        .withColumn(
            "own",
            eligible_blocks[
                hash_partition_id(
                    F.size(eligible_blocks), "region", "cell", "key"
                ).cast("int")
            ],
        )
        .withColumn("other", F.explode(F.filter("blocks", needs_comparison)))
    )
    region = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
    # In a two-block region, tag rows by block, because within-block pairs are evaluated in that block's own region.
    with_block_tag = F.array_append("tags", F.xxhash64("region", "own"))
    tags = F.when(F.col("own") == F.col("other"), F.col("tags")).otherwise(
        with_block_tag
    )
    return block_pairs.select(
        region.alias("region"), tags.alias("tags"), *_MEMBER_COLUMNS
    )


def _join_leaves(
    leaves: DataFrame, shingle_sets: DataFrame, threshold: Fraction, leaf_load: int
) -> DataFrame:
    """Self-join each leaf region, batching many leaves per UDF call because most contain only two or three texts."""
    batch_id = hash_partition_id(
        estimate_num_partitions(leaves, F.col("load"), leaf_load), "region"
    )

    def link_batch(rows: pa.Table) -> pa.Table:
        return _link_leaves(rows.sort_by("key"), threshold)

    batches = (
        leaves.select("region", "key", "copies", "tags", batch_id.alias("lot"))
        .join(shingle_sets, "key")
        .groupBy("lot")
    )
    return batches.applyInArrow(link_batch, "key binary, partner binary, n_links long")


def _link_leaves(rows: pa.Table, threshold: Fraction) -> pa.Table:
    shingle_sets = _decode_shingle_sets(rows["shingles"])
    copies = rows["copies"].to_numpy()
    tag_lists = rows["tags"].combine_chunks()
    tags = Ragged(
        tag_lists.values.to_numpy(), tag_lists.offsets.to_numpy().astype(np.int64)
    )
    partners = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    _, regions = group_indices(rows["region"].to_numpy())
    for region in range(len(regions)):
        indices = regions[region]
        region_tags = tags.take(indices)
        candidate_mask = (intersection_sizes(region_tags, region_tags) == 0) & ~np.eye(
            len(indices), dtype=bool
        )
        adjacency = find_similar_pairs(
            shingle_sets.take(indices), candidate_mask, threshold
        )
        partners[indices], n_links[indices] = (
            indices[label_connected_components(adjacency)],
            adjacency @ copies[indices],
        )
    return pa.table(
        {"key": rows["key"], "partner": rows["key"].take(partners), "n_links": n_links}
    ).filter(n_links > 0)


def _decode_shingle_sets(encoded: pa.ChunkedArray) -> Ragged:
    return Ragged.from_binary(encoded, np.uint64)
