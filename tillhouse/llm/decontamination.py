"""Detect and remove documents that contain benchmark items, to prevent test data from leaking into training."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.containment_index import ContainmentIndex
from tillhouse.llm.frames import (
    hash_partition_id,
    estimate_num_partitions,
    limit_arrow_batch_size,
)
from tillhouse.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    Texts,
    shingle_sets,
    slice_texts,
    split_words,
)
from tillhouse.operators.reuse import materialize

BENCHMARK_BLOCK_BYTES = 16 * 2**20

_SEARCH_BYTES = 2 * 2**20
_ITEM_BYTES = 256
_MATCH_FIELDS = ("item_id", "n_item_shingles", "n_shared")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    min_words: int = 3,
    miss_rate: float = 1e-6,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Match each row of ``docs`` (``doc_id``, ``text``) to the ``benchmark`` items (``item_id``, ``text``) it contains.

    Returns ``doc_id``, ``item_id``, ``n_item_shingles``, ``n_shared`` and the exact ratio ``containment``, which is
    greater than or equal to ``threshold``. Shingles are ``width`` consecutive words, ignoring case and ASCII
    punctuation. The false negative probability is at most ``miss_rate`` at the threshold and much lower above it.

    The corpus is scanned without a shuffle. The benchmark is sized and sent to the tasks in blocks of about
    ``block_bytes``, with one corpus scan per block.

    Null texts and texts without words never match, on either side. An item with fewer than ``width`` words is a single
    shingle and matches wherever those words appear consecutively. To avoid spurious matches, an item with fewer than
    ``min_words`` words only matches a document consisting of exactly those words. Long texts are not truncated.
    Duplicate documents each produce their own matches, while duplicate items are deduplicated. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    limit_arrow_batch_size(docs)
    result = None
    for matches in _iter_block_matches(
        benchmark, threshold, width, min_words, miss_rate, block_bytes
    ):
        pairs = docs.select("doc_id", F.inline_outer(matches)).where(
            F.col("n_shared").isNotNull()
        )
        # Materialize earlier passes so that their benchmark blocks can be released.
        result = pairs if result is None else materialize(result).unionByName(pairs)
    return result.withColumn(
        "containment", F.col("n_shared") / F.col("n_item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    min_words: int = 3,
    miss_rate: float = 1e-6,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no match in :func:`find_contamination`, preserving all columns."""
    limit_arrow_batch_size(docs)
    for block, matches in enumerate(
        _iter_block_matches(
            benchmark, threshold, width, min_words, miss_rate, block_bytes
        )
    ):
        docs = (materialize(docs) if block else docs).where(F.size(matches) == 0)
    return docs


def _iter_block_matches(
    benchmark: DataFrame,
    threshold: float,
    width: int,
    min_words: int,
    miss_rate: float,
    block_bytes: int,
) -> Iterator[Column]:
    """Yield an array column of matches in ``text`` for each benchmark block. There is always at least one block."""
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and width >= 1):
        raise ValueError(
            "threshold must lie in (0, 1], miss_chance in (0, 1), and width must be at least 1"
        )
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where(F.col("text").isNotNull())
        .distinct()
    )
    n_blocks = estimate_num_partitions(
        items, F.octet_length("text") + _ITEM_BYTES, block_bytes
    )
    for block in range(n_blocks):
        block_items = items.where(
            hash_partition_id(n_blocks, "item_id", "text") == block
        ).toArrow()
        yield _build_match_column(block_items, threshold, width, min_words, miss_rate)


def _build_match_column(
    items: pa.Table, threshold: float, width: int, min_words: int, miss_rate: float
) -> Column:
    schema = f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
    indexes = [
        (
            item_width,
            rows,
            ContainmentIndex(
                _build_shingle_sets(items["text"].take(rows), item_width),
                threshold,
                miss_rate,
            ),
        )
        for item_width, rows in _group_by_shingle_width(items["text"], width, min_words)
    ]
    if not indexes:
        return F.array().cast(schema)
    item_ids = items["item_id"].combine_chunks()

    def search_batch(texts: pa.Array) -> pa.Array:
        results = []
        for item_width, rows, index in indexes:
            text_idx, item_idx, n_shared = index.search(
                _build_shingle_sets(texts, item_width)
            )
            results.append(
                [text_idx, rows[item_idx], index.items.sizes[item_idx], n_shared]
            )
        pairs = np.hstack(results)
        text_idx, item_idx, n_shingles, n_shared = pairs.take(
            np.argsort(pairs[0], kind="stable"), axis=1
        )
        matches = pa.StructArray.from_arrays(
            [item_ids.take(item_idx), n_shingles, n_shared], _MATCH_FIELDS
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), matches
        )

    @F.arrow_udf(schema)
    def find_contained_items(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [search_batch(batch) for batch in slice_texts(texts, _SEARCH_BYTES)]
        )

    return find_contained_items("text")


def _group_by_shingle_width(
    items: Texts, width: int, min_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shingle width with the row indices of the items that use it, skipping items without words."""
    n_words = np.concatenate(
        [
            split_words(batch, WHITESPACE_AND_PUNCTUATION).hashes.sizes
            for batch in slice_texts(items)
        ]
    )
    widths = np.where(
        (0 < n_words) & (n_words < min_words), width, np.minimum(n_words, width)
    )
    for item_width in np.unique(widths[widths > 0]).tolist():
        yield item_width, np.flatnonzero(widths == item_width)


def _build_shingle_sets(texts: Texts, width: int) -> Ragged:
    return shingle_sets(pc.utf8_lower(texts), width, WHITESPACE_AND_PUNCTUATION)
