"""Build word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000) and pool them per document.

Each word's hash determines a sparse random index vector with a few +1 and -1 entries. Its context vector is the sum
of its neighbours' index vectors across the corpus. Words are hashed into a fixed number of buckets, so the table size
is independent of the corpus. The sums are integers, so the result doesn't depend on partitioning.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)
from tillhouse.llm.frames import limit_arrow_batch_size
from tillhouse.llm.words import Texts, TokenizedTexts, slice_texts, split_words

VOCAB_BUCKETS = 2**15
CONTEXT_DIMENSIONS = 64
SHAPE_DIMENSIONS = 64
NONZEROS = 4
WINDOW = 2
PASSAGE_WORDS = 256
N_FEATURES = CONTEXT_DIMENSIONS + SHAPE_DIMENSIONS + 4

_NUM_STRIPES = 128
_TASKS_PER_SUM = 1024
_SUMS_SCHEMA = "stripe long, sums binary"
_MAX_SHAPE_LENGTH = 8


def fit_context_vectors(docs: DataFrame) -> np.ndarray:
    """Fit the table of L2-normalized context vectors (8 MB) on every ``text`` in ``docs``."""
    limit_arrow_batch_size(docs)
    partial_sums = docs.select("text").mapInArrow(
        _accumulate_context_sums, _SUMS_SCHEMA
    )
    partial_sums = partial_sums.withColumn(
        "wave", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    intermediate_sums = partial_sums.groupBy("stripe", "wave").applyInArrow(
        _sum_stripes, _SUMS_SCHEMA
    )
    table = np.zeros((_NUM_STRIPES, VOCAB_BUCKETS * CONTEXT_DIMENSIONS // _NUM_STRIPES))
    for row in (
        intermediate_sums.groupBy("stripe")
        .applyInArrow(_sum_stripes, _SUMS_SCHEMA)
        .collect()
    ):
        table[row["stripe"]] = np.frombuffer(row["sums"], np.int64)
    table = table.reshape(VOCAB_BUCKETS, CONTEXT_DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def pool_features(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Return one row of ``N_FEATURES`` features per text, all zero for a text with no words.

    The features are the mean context vector; the mean word-shape index vector, a fallback for words too rare to have
    a useful context; the norm of the mean context vector; the distinct-word ratio, averaged over passages of
    ``PASSAGE_WORDS`` that cover the text; the ratio of consecutive duplicate words; and the log word count.
    """
    return np.concatenate(
        [
            _pool_slice(split_words(text_slice), vectors)
            for text_slice in slice_texts(texts)
        ]
    )


def _index_vectors(
    hashes: np.ndarray, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index and sign of each nonzero entry, using one byte of the hash per entry."""
    for byte in hashes.view(np.uint8).reshape(-1, 8).T[:NONZEROS]:
        yield byte % np.uint8(dimensions), 1 - 2 * (byte >> 7).astype(np.int64)


def _word_buckets(words: Ragged) -> np.ndarray:
    return (words.values >> np.uint64(8 * NONZEROS)).view(np.int64) & (
        VOCAB_BUCKETS - 1
    )


def _accumulate_context_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(VOCAB_BUCKETS * CONTEXT_DIMENSIONS, np.int64)
    for text_slice in (
        text_slice for batch in batches for text_slice in slice_texts(batch["text"])
    ):
        words = split_words(text_slice).hashes
        row_starts = _word_buckets(words) * CONTEXT_DIMENSIONS
        doc_indices = words.owners()
        for index, sign in _index_vectors(words.values, CONTEXT_DIMENSIONS):
            for lag in range(1, WINDOW + 1):
                same_doc = doc_indices[lag:] == doc_indices[:-lag]
                np.add.at(sums, row_starts[lag:] + index[:-lag], sign[:-lag] * same_doc)
                np.add.at(sums, row_starts[:-lag] + index[lag:], sign[lag:] * same_doc)
    if sums.any():
        stripes = Ragged(
            sums, np.arange(_NUM_STRIPES + 1) * (len(sums) // _NUM_STRIPES)
        )
        yield pa.record_batch(
            {"stripe": np.arange(_NUM_STRIPES), "sums": stripes.to_binary()}
        )


def _sum_stripes(parts: pa.Table) -> pa.Table:
    total = (
        Ragged.from_binary(parts["sums"], np.int64)
        .values.reshape(len(parts), -1)
        .sum(axis=0)
    )
    return pa.table({"stripe": parts["stripe"][:1], "sums": [total.tobytes()]})


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's shape: its bucketed length and the character classes of its first, middle and last bytes."""
    char_classes = np.arange(256)
    for chars in (
        string.ascii_lowercase.encode(),
        string.ascii_uppercase.encode(),
        string.digits.encode(),
    ):
        char_classes[list(chars)] = chars[0]
    char_classes[0x80:] = ord("a")
    shapes = 1 + np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH) // 4
    for position in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = 256 * shapes + char_classes[words.utf8.values[position]]
    return splitmix64(shapes)


def _distinct_word_ratios(words: Ragged) -> np.ndarray:
    """Return each text's distinct-word ratio, averaged over passages.

    The ratio over a whole text would fall with its length. The last passage is aligned to the end of the text.
    """
    n_passages = -(-words.sizes // PASSAGE_WORDS)
    sizes = np.repeat(np.minimum(words.sizes, PASSAGE_WORDS), n_passages)
    starts = np.repeat(words.offsets[:-1], n_passages) + PASSAGE_WORDS * concat_ranges(
        0, n_passages
    )
    starts = np.minimum(starts, np.repeat(words.offsets[1:], n_passages) - sizes)
    passages = Ragged(
        words.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    )
    for passage_index in range(len(passages)):
        passages[passage_index].sort()
    is_first_occurrence = run_starts(passages.values)
    is_first_occurrence[passages.offsets[:-1]] = True
    ratios = Ragged(
        passages.totals(is_first_occurrence) / sizes, sizes_to_offsets(n_passages)
    )
    return ratios.totals(ratios.values) / np.maximum(n_passages, 1)


def _pool_slice(words: TokenizedTexts, vectors: np.ndarray) -> np.ndarray:
    hashes = words.hashes
    doc_indices = words.hashes.owners()
    n_texts = len(words.hashes)
    keys, counts = np.unique(
        doc_indices * VOCAB_BUCKETS + _word_buckets(hashes), return_counts=True
    )
    buckets = Ragged(
        keys % VOCAB_BUCKETS,
        np.searchsorted(keys, np.arange(n_texts + 1) * VOCAB_BUCKETS),
    )
    weights = Ragged(counts.astype(np.float32), buckets.offsets)
    context_sums = np.zeros((n_texts, CONTEXT_DIMENSIONS))
    for doc_index in range(n_texts):
        context_sums[doc_index] = weights[doc_index] @ vectors[buckets[doc_index]]

    shape_sums = np.zeros(n_texts * SHAPE_DIMENSIONS, np.int64)
    for index, sign in _index_vectors(_hash_word_shapes(words), SHAPE_DIMENSIONS):
        np.add.at(shape_sums, doc_indices * SHAPE_DIMENSIONS + index, sign)

    n_repeats = hashes.totals(
        np.diff(hashes.values + doc_indices.view(np.uint64), prepend=np.uint64(0)) == 0
    )
    sums = [
        context_sums,
        shape_sums.reshape(-1, SHAPE_DIMENSIONS),
        np.linalg.norm(context_sums, axis=1),
    ]
    n_words = np.maximum(hashes.sizes, 1)
    means = [
        np.column_stack(sums) / n_words[:, None],
        _distinct_word_ratios(hashes),
        n_repeats / n_words,
    ]
    return np.column_stack([*means, np.log1p(hashes.sizes) / 10]).astype(np.float32)
