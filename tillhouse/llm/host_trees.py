"""Learn path templates for all hosts, splitting trees that are too large for one task level by level.

A small branch is processed in a single task. For a large branch, Spark aggregates label counts per child, and one task
merges the children by streaming over those counts. Each merged child becomes a branch at the next level. Both code paths
run the same tests in the same order, so the templates don't depend on where a tree is split.
"""

from collections.abc import Iterator
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.path_tree import (
    END_OF_PATH,
    PRIOR_BAD_SHARE,
    PRIOR_PAGES,
    Branch,
    learn_templates,
    merge_siblings,
)
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.reuse import stored

LEAVES_PER_TASK = 20_000

_BRANCH_KEYS = ("host", "branch")
_CHILD_KEYS = (*_BRANCH_KEYS, "segment")
_TEMPLATES_SCHEMA = "host string, general array<string>, template string, n_labelled long, bad_share double"
_MERGES_SCHEMA = pa.schema(
    [(name, pa.string()) for name in (*_CHILD_KEYS, "group", "name")]
)
_BATCH_ROWS = 10_000


def learn_host_templates(
    leaves: DataFrame, leaves_per_task: int = LEAVES_PER_TASK
) -> DataFrame:
    """Compute ``template``, ``n_labelled`` and ``bad_share`` per leaf (``host``, ``general``, ``bad``, ``good``)."""
    root_values = {
        "branch": "",
        "pattern": "",
        "prior": PRIOR_BAD_SHARE,
        "labelled_above": 0,
    }
    leaves = leaves.withColumns(
        {name: F.lit(value) for name, value in root_values.items()}
    )
    smoothed_share = (F.col("n_bad") + PRIOR_PAGES * F.col("prior")) / (
        F.col("n_labelled") + PRIOR_PAGES
    )
    bad_share = F.when(
        F.col("n_labelled") == F.col("labelled_above"), F.col("prior")
    ).otherwise(smoothed_share)
    template = (
        F.when(F.col("pattern") == "", "/")
        .otherwise(F.col("pattern"))
        .alias("template")
    )
    is_small = F.col("n_leaves") <= leaves_per_task

    template_dfs = []
    for depth in count():
        totals = leaves.groupBy(*_BRANCH_KEYS).agg(
            F.count("*").alias("n_leaves"),
            F.sum("bad").alias("n_bad"),
            F.sum(F.col("bad") + F.col("good")).alias("n_labelled"),
        )
        level = stored(
            join_lookup(leaves, totals, _BRANCH_KEYS).withColumns(
                {"bad_share": bad_share, "depth": F.lit(depth)}
            )
        )
        is_terminal = F.size("general") < depth
        template_dfs += [
            level.where(is_terminal).select(
                "host", "general", template, "n_labelled", "bad_share"
            ),
            level.where(~is_terminal & is_small)
            .groupBy(*_BRANCH_KEYS)
            .applyInArrow(_learn_branch_templates, _TEMPLATES_SCHEMA),
        ]
        large_branch_leaves = level.where(~is_terminal & ~is_small)
        if large_branch_leaves.isEmpty():
            return union_by_name(template_dfs)
        leaves = _descend_one_level(large_branch_leaves, depth)


def _learn_branch_templates(leaves: pa.Table) -> pa.Table:
    host, *branch_state = (
        leaves[name][0].as_py()
        for name in ("host", "depth", "pattern", "prior", "labelled_above")
    )
    paths = zip(*(leaves[name].to_pylist() for name in ("general", "bad", "good")))
    rows = [
        (path, template)
        for template in learn_templates(paths, *branch_state)
        for path in template.paths
    ]
    return pa.table(
        {
            "host": [host] * len(rows),
            "general": pa.array([path for path, _ in rows], pa.list_(pa.string())),
            "template": [template.pattern for _, template in rows],
            "n_labelled": [template.n_labelled for _, template in rows],
            "bad_share": [template.bad_share for _, template in rows],
        }
    )


def _descend_one_level(leaves: DataFrame, depth: int) -> DataFrame:
    """Merge the children of each branch and reassign every leaf to its child's merged group."""
    leaves = leaves.withColumn(
        "segment", F.coalesce(F.get("general", depth), F.lit(END_OF_PATH))
    )
    children = leaves.groupBy(*_CHILD_KEYS).agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    merges = stored(
        union_by_name(
            [
                children,
                join_lookup(
                    _find_discriminative_prefixes(leaves, depth), children, _CHILD_KEYS
                ),
            ]
        )
        .repartition(*_BRANCH_KEYS)
        .sortWithinPartitions(*_BRANCH_KEYS, -F.col("bad") - F.col("good"), "segment")
        .mapInArrow(
            _merge_children,
            ", ".join(f"`{name}` string" for name in _MERGES_SCHEMA.names),
        )
    )
    with_groups = join_lookup(leaves, merges.drop("name"), _CHILD_KEYS)
    with_group_names = join_lookup(
        with_groups,
        merges.dropna(subset="name").drop("segment"),
        [*_BRANCH_KEYS, "group"],
    )
    return with_group_names.select(
        "host",
        "general",
        "bad",
        "good",
        F.concat_ws("/", "branch", "group").alias("branch"),
        F.concat_ws(
            "/", "pattern", F.when(F.col("name") != END_OF_PATH, F.col("name"))
        ).alias("pattern"),
        F.col("bad_share").alias("prior"),
        F.col("n_labelled").alias("labelled_above"),
    )


def _find_discriminative_prefixes(leaves: DataFrame, depth: int) -> DataFrame:
    """Count labels by path prefix under each child. Only shared prefixes with both labels can distinguish children."""
    prefix_lengths = F.explode(F.sequence(F.lit(1), F.size("general") - depth))
    prefix_hash = F.xxhash64(
        F.slice(F.array_append("general", END_OF_PATH), depth + 2, F.col("length"))
    ).cast("string")
    prefix_counts = stored(
        leaves.where(F.col("segment") != END_OF_PATH)
        .withColumn("length", prefix_lengths)
        .groupBy(*_CHILD_KEYS, prefix_hash.alias("part"))
        .agg(F.sum("bad").alias("part_bad"), F.sum("good").alias("part_good"))
    )
    is_discriminative = (
        (F.count("*") > 1) & (F.sum("part_bad") > 0) & (F.sum("part_good") > 0)
    )
    selected_prefixes = (
        prefix_counts.groupBy(*_BRANCH_KEYS, "part")
        .agg(is_discriminative.alias("contested"))
        .where("contested")
        .drop("contested")
    )
    return join_lookup(prefix_counts, selected_prefixes, [*_BRANCH_KEYS, "part"])


def _merge_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_children(rows: Iterator[dict]) -> Iterator[Branch]:
        for totals, child_rows in groupby(rows, itemgetter("segment", "bad", "good")):
            prefixes = {
                row["part"]: Branch(row["part"], row["part_bad"], row["part_good"])
                for row in child_rows
                if row["part"]
            }
            yield Branch(*totals, prefixes)

    merges = (
        (*branch_key, segment, group.segment, name)
        for branch_key, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*_BRANCH_KEYS),
        )
        for segment, group, name in merge_siblings(iter_children(rows))
    )
    while chunk := list(islice(merges, _BATCH_ROWS)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_MERGES_SCHEMA
        )
