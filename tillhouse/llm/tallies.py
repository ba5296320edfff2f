"""Corpus-wide n-gram counts for each block of texts.

Each block counts its n-grams locally and shuffles them to shards by hash. Shards sum the counts and return the totals
in request order, so responses can omit the keys. Even the most frequent n-gram takes only one entry per block, which
avoids hot keys, and no task holds more than one block or one shard at a time. Entries are packed into binary columns.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import Ragged, sizes_to_offsets, run_starts

BLOCK_BYTES = 4 * 2**20


def shard_key_counts(
    blocks: DataFrame,
    count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    num_shards: int,
    key_type: type,
) -> DataFrame:
    """Split each block's key counts by shard, returning ``(block, shard, keys, counts)`` rows.

    ``count_keys`` must return a block's sorted 64-bit keys and their counts. The high bits of a key determine its
    shard. A 32-bit ``key_type`` keeps only the low bits, which halves the shuffle size at the cost of occasional
    collisions, where two keys both get their combined total.
    """

    def shard_block(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, counts = count_keys(rows)
        shard_ids = (
            ((keys >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)
        ).astype(np.int64)
        starts = np.flatnonzero(run_starts(shard_ids))
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "block": pa.repeat(group_key[0], len(starts)),
                "shard": shard_ids[starts],
                "keys": Ragged(keys.astype(key_type), offsets).to_binary(),
                "counts": _encode_varints(Ragged(counts, offsets)),
            }
        )

    return blocks.groupBy("block").applyInArrow(
        shard_block, "block long, shard long, keys binary, counts binary"
    )


def sum_shard_counts(
    shard: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Return a shard's distinct keys, their total counts, and each row's indices into the distinct keys."""
    requested_keys = Ragged.from_binary(shard["keys"], key_type)
    key_indices, keys = pd.factorize(requested_keys.values)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_indices, _decode_varints(shard["counts"]))
    return keys, totals, Ragged(key_indices, requested_keys.offsets)


def compute_block_totals(key_counts: DataFrame, key_type: type) -> DataFrame:
    """Return ``(block, shard, totals)`` rows to cogroup with the blocks and pass to :func:`decode_block_totals`."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        _, totals, key_indices = sum_shard_counts(shard, key_type)
        encoded_totals = _encode_varints(
            Ragged(totals[key_indices.values], key_indices.offsets)
        )
        return shard.select(["block", "shard"]).append_column("totals", encoded_totals)

    return key_counts.groupBy("shard").applyInArrow(
        aggregate_shard, "block long, shard long, totals binary"
    )


def decode_block_totals(block_totals: pa.Table) -> np.ndarray:
    """Decode the corpus-wide totals for a block's keys, in the same order as its local key counts."""
    return _decode_varints(block_totals.sort_by("shard")["totals"])


def _encode_varints(rows: Ragged) -> pa.Array:
    """Encode rows as varints: 7 bits per byte, low bits first, top bit for continuation. Most counts take one byte."""
    values = rows.values.astype(np.int64)
    sizes = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >> shift > 0
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return Ragged(data, starts[rows.offsets]).to_binary()


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data = Ragged.from_binary(encoded).values
    ends = np.flatnonzero(data <= 0x7F)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - offset_from_end] & 0x7F
        )
    return values
