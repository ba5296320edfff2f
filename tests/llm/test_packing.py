import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import make_documents_df, edge_case_documents, read_parquet_rows
from tillhouse.llm import packing, queries
from tillhouse.llm.bin_completion import BinCompletion
from tillhouse.llm.packing import pack_documents


def optimal_bin_count(lengths, capacity):
    @cache
    def search(n_placed, residuals):
        if n_placed == len(lengths):
            return len(residuals)
        length = lengths[n_placed]
        candidates = [
            (*residuals[:n], residual - length, *residuals[n + 1 :])
            for n, residual in enumerate((*residuals, capacity))
        ]
        return min(
            search(n_placed + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if min(candidate) >= 0
        )

    return search(0, ())


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def get_sequence_lengths(pieces_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_bin_completion_finds_provably_optimal_packing():
    rng, n_improved = random.Random(5), 0
    for _ in range(1000):
        capacity = rng.choice([10, 21, 40])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        lengths = sorted(
            (rng.randint(low, high) for _ in range(rng.randrange(11))), reverse=True
        )
        solver = BinCompletion(lengths, capacity, steps=10**6)
        best_fit_bins, bins = solver.best_fit(), solver.solve()
        assert sorted(length for items in bins for length in items) == sorted(lengths)
        assert all(sum(items) <= capacity for items in bins)
        assert solver.proven_optimal and len(bins) == optimal_bin_count(
            lengths, capacity
        )
        n_improved += len(bins) < len(best_fit_bins)
    assert n_improved > 5


@pytest.mark.parametrize(("steps", "expected"), [(0, 1100), (10_000, 900)])
def test_bin_completion_improves_on_best_fit_worst_case(steps, expected):
    lengths = [513] * 600 + [258] * 600 + [257] * 600 + [254] * 1200
    assert len(BinCompletion(lengths, 1024, steps).solve()) == expected


def test_packing_of_edge_case_rows_is_independent_of_partitioning(spark, tokenizer):
    rows = edge_case_documents() + [
        (200 + count, " a" * count) for count in (62, 63, 64, 127, 128)
    ]
    docs_df = make_documents_df(spark, rows)
    pieces_df = pack_documents(docs_df, capacity=64, pieces_per_lot=2000).cache()
    assert_rows_equal(
        pieces_df.drop("sequence_id", "offset"), expected_pieces(tokenizer, rows, 64)
    )
    get_sequence_lengths(pieces_df, 64)
    assert_rows_equal(
        pack_documents(docs_df.coalesce(1), capacity=64, pieces_per_lot=2000),
        collect_sorted_rows(pieces_df),
    )


def test_duplicate_rows_do_not_skew_packing_batches(spark, tokenizer, bound_rows):
    rows = (
        [(None, None)] * 1000
        + [(1, " a" * 70)] * 1000
        + [(i, " b" * (i % 50)) for i in range(1000)]
    )
    bound_rows(packing, "_places", 300)
    pieces_df = pack_documents(
        make_documents_df(spark, rows), capacity=64, pieces_per_lot=200
    ).cache()
    assert_rows_equal(
        pieces_df.drop("sequence_id", "offset"), expected_pieces(tokenizer, rows, 64)
    )
    get_sequence_lengths(pieces_df, 64)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_corpus_packing_efficiency_exceeds_99_percent(spark, corpus, tokenizer):
    pieces_df = queries.packed_sequences(spark, corpus).cache()
    expected = expected_pieces(
        tokenizer, read_parquet_rows(corpus, "documents", "doc_id", "text"), 1024
    )
    assert_rows_equal(
        pieces_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected],
    )
    assert np.mean(get_sequence_lengths(pieces_df, 1024)) > 0.99 * 1024
