import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    awkward,
    edge_case_documents,
    reference_shingles,
    reference_words,
)
from tillhouse.llm.arrays import Ragged, splitmix64
from tillhouse.llm.tallies import (
    compute_block_totals,
    decode_block_totals,
    shard_key_counts,
)
from tillhouse.llm.words import shingle_sets, slice_texts, split_words

TEXTS = [text for _, text in edge_case_documents()] + [
    "ab",
    "cd",
    "abcdefgh12345678",
    "12345678abcdefgh",
    "a\0",
    "a\0\0",
]


@pytest.mark.parametrize("fold_case", [False, True])
def test_word_hashes_are_equal_iff_words_are_equal(fold_case):
    hashes = split_words(pa.array(TEXTS)[2:], fold_case=fold_case).hashes
    word_lists = [reference_words(text, fold_case) for text in TEXTS[2:]]
    assert hashes.sizes.tolist() == [len(words) for words in word_lists]
    pairs = set(
        zip(hashes.values.tolist(), (word for words in word_lists for word in words))
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_intersections_match_reference(width):
    rng = random.Random(width)
    texts = [
        None,
        *[" ".join(rng.choices("aAb", k=rng.randrange(9))) for _ in range(80)],
        awkward(rng, 99),
    ]
    actual = shingle_sets(pa.array(texts), width)
    expected = [reference_shingles(reference_words(t, True), width) for t in texts]
    for i, left_shingles in enumerate(expected):
        for j, right_shingles in enumerate(expected):
            assert len(np.intersect1d(actual[i], actual[j], assume_unique=True)) == len(
                left_shingles & right_shingles
            )


def test_slice_texts_keeps_each_text_intact():
    batches = list(slice_texts(pa.chunked_array([TEXTS[:9], TEXTS[9:]]), 500))
    assert len(batches) > 5
    assert [text for batch in batches for text in batch.to_pylist()] == TEXTS
    assert len(shingle_sets(pa.array([], pa.string()), 5)) == 0


def test_ragged_array_round_trips_through_binary():
    ragged = Ragged.of(
        [np.array(row, np.uint64) for row in ([], [2**64 - 1, 0], [], [7])]
    )
    decoded = Ragged.from_binary(ragged.to_binary()[1:], np.uint64)
    assert [decoded[i].tolist() for i in range(len(decoded))] == [
        [2**64 - 1, 0],
        [],
        [7],
    ]


def test_block_totals_sum_key_counts_across_corpus(spark):
    keys = np.sort(splitmix64(np.arange(1, 9)))
    counts = np.array([0, 1, 42, 43, 127, 128, 2**14, 2**45])
    sharded_counts_df = shard_key_counts(
        spark.range(3).select(F.col("id").alias("block")),
        lambda _: (keys, counts),
        4,
        np.uint64,
    )
    block_totals = (
        compute_block_totals(sharded_counts_df, np.uint64).where("block = 1").toArrow()
    )
    assert decode_block_totals(block_totals).tolist() == (3 * counts).tolist()
