"""Prefix filtering for the Jaccard join: build candidate regions of texts that share one of their rarest shingles.

Unrelated texts are all at distance 1 from any pivot, so pivots alone would put the whole corpus into every window.
Prefix filtering separates them without false negatives. With shingles globally ordered rarest first, two sets with
similarity >= t overlap within the first ``n - ceil(t n) + 1`` of their n shingles (Bayardo, Ma and Srikant, WWW 2007).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import hash_partition_id
from tillhouse.llm.tallies import (
    compute_block_totals,
    decode_block_totals,
    shard_key_counts,
)
from tillhouse.llm.words import shingle_sets
from tillhouse.operators.joins import join_lookup

_MAX_SEEN_KEYS = 2**18


def profile_texts(
    texts: DataFrame, threshold: Fraction, width: int, n_blocks: int
) -> DataFrame:
    """Compute ``n_shingles``, ``rarest`` and ``shingles`` for each distinct ``key`` in ``texts`` (``key``, ``text``).

    ``rarest`` holds the prefix shingles that also occur in another text, and ``shingles`` is the full serialized set.
    Most texts have no shared prefix shingles and cannot match, so both columns are null for them.
    """
    blocks = texts.mapInArrow(_drop_seen_texts, texts.schema).withColumn(
        "block", hash_partition_id(n_blocks, "key")
    )

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            shingle_sets(_deduplicate_by_key(block)["text"], width).values,
            return_counts=True,
        )

    def profile(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _profile_block(
            _deduplicate_by_key(block), decode_block_totals(totals), threshold, width
        )

    block_totals = compute_block_totals(
        shard_key_counts(blocks, count_shingles, n_blocks, np.uint32), np.uint32
    )
    cogrouped = blocks.groupBy("block").cogroup(block_totals.groupBy("block"))
    return cogrouped.applyInArrow(
        profile, "key binary, n_shingles long, rarest array<long>, shingles binary"
    )


def build_candidate_regions(profiles: DataFrame) -> DataFrame:
    """Return ``(region, key, tags)`` rows such that every pair of similar texts shares a region.

    A shingle's region ID is the minimum key hash of the texts with it in their prefix, so the hundreds of shingles
    shared by near duplicates map to only a few regions. ``tags`` lists a text's earlier regions, so each pair is
    assigned only to the first region that contains both texts.
    """
    postings = profiles.select("key", F.explode("rarest").alias("shingle"))
    shingle_regions = postings.groupBy("shingle").agg(
        F.min(F.xxhash64("key")).alias("region"), F.count("*").alias("holders")
    )
    assignments = join_lookup(
        postings,
        shingle_regions.where(F.col("holders") > 1).drop("holders"),
        ["shingle"],
    )
    return (
        assignments.groupBy("key")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .select("key", "regions", F.posexplode("regions").alias("earlier", "region"))
        .select("region", "key", F.slice("regions", 1, F.col("earlier")).alias("tags"))
    )


def _drop_seen_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply best-effort deduplication before the shuffle, so a heavily duplicated text doesn't skew its block."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_SEEN_KEYS:
            seen.clear()
        unseen = {
            key: row
            for row, key in enumerate(batch["key"].to_pylist())
            if key not in seen
        }
        seen.update(unseen)
        yield batch.take(pa.array(unseen.values(), pa.int64()))


def _deduplicate_by_key(table: pa.Table) -> pa.Table:
    return table.filter(~table["key"].to_pandas().duplicated().to_numpy())


def _profile_block(
    block: pa.Table, doc_freqs: np.ndarray, threshold: Fraction, width: int
) -> pa.Table:
    sets = shingle_sets(block["text"], width)
    distinct_shingles, _ = np.unique(sets.values, return_counts=True)
    positions = pd.Index(distinct_shingles[doc_freqs > 1]).get_indexer(sets.values)
    shared = sets.where(positions >= 0)
    shared_freqs = doc_freqs[doc_freqs > 1][positions[positions >= 0]]
    # Shingles unique to a text sort first, leaving this many prefix slots for its shared shingles.
    prefix_slots = (
        shared.sizes + (-sets.sizes * threshold.numerator) // threshold.denominator + 1
    )

    rarest = [None] * len(sets)
    shingles = [None] * len(sets)
    for row in np.flatnonzero((prefix_slots > 0) & (shared.sizes > 0)):
        order = np.argsort(
            shared_freqs[shared.offsets[row] : shared.offsets[row + 1]], kind="stable"
        )
        rarest[row] = shared[row][order[: prefix_slots[row]]].view(np.int64)
        shingles[row] = sets[row].tobytes()
    return pa.table(
        {
            "key": block["key"],
            "n_shingles": sets.sizes,
            "rarest": pa.array(rarest, pa.list_(pa.int64())),
            "shingles": pa.array(shingles, pa.binary()),
        }
    )
