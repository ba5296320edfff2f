"""A MinHash index that finds short items in long texts, partitioned by size like LSH Ensemble (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is near zero between a short item and a long text that contains it. Items
are therefore partitioned by size, and each partition MinHashes a text's shingles in chunks no larger than its items.
If a fraction t of an item's n shingles occurs anywhere in the text, then for each hash function its MinHash matches
that of some chunk of c shingles with probability at least ``t n / (n + c - 1)``. Each partition uses enough hash
functions to keep the false negative probability below the requested bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import Ragged, group_indices, concat_ranges, splitmix64

_PREFILTER_BITS = 22


class ContainmentIndex:
    """Index of ``items`` (sorted, non-empty shingle sets) for finding containment of at least ``threshold``."""

    def __init__(self, items: Ragged, threshold: float, miss_rate: float):
        self.items = items
        self.threshold = threshold
        exponents, item_groups = group_indices(np.log2(items.sizes).astype(int))
        self.partitions = [
            _Partition(items, item_groups[i], 2**exponent, threshold, miss_rate)
            for i, exponent in enumerate(exponents.tolist())
        ]

    def search(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search sorted shingle sets and return each match's text index, item index and exact shared shingle count."""
        candidates = np.concatenate(
            [
                pairs
                for partition in self.partitions
                for pairs in partition.candidates(texts)
            ]
        )
        text_idx, item_idx = np.divmod(np.unique(candidates), len(self.items))
        n_shared = np.zeros(len(text_idx), np.int64)
        candidate_rows, pair_indices = group_indices(text_idx)
        for i, row in enumerate(candidate_rows):
            text_set = texts[row]
            item_sets = self.items.take(item_idx[pair_indices[i]])
            is_shared = (
                text_set.take(np.searchsorted(text_set, item_sets.values), mode="clip")
                == item_sets.values
            )
            n_shared[pair_indices[i]] = item_sets.totals(is_shared)
        is_match = n_shared / self.items.sizes[item_idx] >= self.threshold
        return text_idx[is_match], item_idx[is_match], n_shared[is_match]


def required_hash_count(size: int, threshold: float, miss_rate: float) -> int:
    """Return the number of hash functions needed for items of at least ``size`` shingles and chunks of that size."""
    collision_prob = threshold * min(size / (2 * size - 1), 0.9)
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


class _Partition:
    """MinHash signatures of the items whose shingle count is in ``[size, 2 * size)``."""

    def __init__(
        self,
        items: Ragged,
        item_indices: np.ndarray,
        size: int,
        threshold: float,
        miss_rate: float,
    ):
        self.size, self.n_items = size, len(items)
        # Shingles are already hashed, so multiplying by odd factors gives independent permutations.
        self.factors = (
            splitmix64(
                1 + np.arange(required_hash_count(size, threshold, miss_rate))
            ).astype(np.uint32)
            | 1
        )
        shingles = items.take(item_indices)
        hashes = shingles.values.astype(np.uint32)
        signatures = np.concatenate(
            [
                np.minimum.reduceat(hashes * factor, shingles.offsets[:-1])
                for factor in self.factors
            ]
        )
        minhashes, positions = group_indices(signatures)
        self.minima = pd.Index(minhashes)
        self.holders = Ragged(
            item_indices[positions.values % len(item_indices)], positions.offsets
        )
        self.sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self.sieve[minhashes % 2**_PREFILTER_BITS] = True

    def candidates(self, texts: Ragged) -> Iterator[np.ndarray]:
        """Yield arrays of candidate pairs that share a MinHash value, encoded as ``text_idx * n_items + item_idx``."""
        n_chunks = -(-texts.sizes // self.size)
        text_idx = np.repeat(np.arange(len(texts)), n_chunks)
        # One column per chunk. Each text's last chunk is padded with its last shingle.
        positions = np.minimum(
            concat_ranges(texts.offsets[:-1], n_chunks * self.size).reshape(
                -1, self.size
            ),
            texts.offsets[text_idx + 1, None] - 1,
        )
        chunks = np.ascontiguousarray(texts.values[positions].astype(np.uint32).T)
        for factor in self.factors:
            minhashes = (chunks * factor).min(axis=0)
            prefilter_hits = np.flatnonzero(
                self.sieve.take(minhashes & np.uint32(2**_PREFILTER_BITS - 1))
            )
            buckets = (
                self.minima.get_indexer(minhashes[prefilter_hits])
                if len(prefilter_hits)
                else prefilter_hits
            )
            items = self.holders.take(buckets[buckets >= 0])
            yield np.repeat(
                text_idx[prefilter_hits[buckets >= 0]], items.sizes
            ) * self.n_items + items.values
