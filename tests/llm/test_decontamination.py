import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    assert_matches_definition,
    make_documents_df,
    edge_case_documents,
    prose,
    reference_shingles,
    table,
    reference_words,
)
from tillhouse.llm import queries
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.containment_index import ContainmentIndex
from tillhouse.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_matches(rows, items):
    def get_shingles(text):
        return reference_shingles(
            reference_words(
                re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
            )
        )

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        for item_id, item_shingles in shingled_items:
            if item_shingles and 4 * len(item_shingles & doc_shingles) >= 3 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles), len(
                    item_shingles & doc_shingles
                ), len(item_shingles & doc_shingles) / len(item_shingles)


@pytest.mark.parametrize("block_bytes", [8_000, 2**24])
def test_finds_exact_reformatted_and_split_items_of_any_size(spark, block_bytes):
    rng = random.Random(16)
    items = [
        (n, prose(rng, rng.choice([5, 8, 13, 20, 44, 150, 600]))) for n in range(30)
    ]
    rows = edge_case_documents()
    for _, text in items:
        words = text.split()
        midpoint = len(words) // 2
        for variant in (
            text,
            text.upper().replace(" ", ",\n"),
            " ".join(words[: rng.randrange(len(words))]),
        ):
            rows.append(
                (
                    len(rows) + 200,
                    f"{prose(rng, 300)} {variant} {prose(rng, rng.randrange(300))}",
                )
            )
        rows.append(
            (
                len(rows) + 200,
                " ".join([*words[midpoint:], prose(rng, 500), *words[:midpoint]]),
            )
        )
    items += [
        (40, None),
        (41, "?!"),
        (42, "one"),
        (None, rows[5][1]),
        (43, rows[11][1][-100:]),
        items[0],
    ]
    rows.append((900, "so a b c d e f g"))
    items.append((44, "a b c d e f g h"))

    docs_df = make_documents_df(spark, rows)
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    expected = list(brute_force_matches(rows, items))
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df, block_bytes=block_bytes), expected
    )
    clean_rows = [row for row in rows if row[0] not in {pair[0] for pair in expected}]
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes),
        collect_sorted_rows(make_documents_df(spark, clean_rows)),
    )


def test_finds_items_shorter_than_shingle_width_in_long_documents(spark, tmp_path):
    filler = prose(random.Random(18), 2000)
    rows = [
        (1, f"{filler} who wrote this poem {filler} name three primes"),
        (2, f"Yes. {filler} name the three primes, who wrote this"),
        (3, "YES!"),
        (4, f"a b c d e f {filler} Name three primes. {filler}"),
    ]
    items = [
        (10, "Who wrote this poem?"),
        (11, "Name three primes."),
        (12, "Yes"),
        (13, "a b c d e f"),
    ]
    docs_df = make_documents_df(spark, rows).coalesce(1)
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    expected = [
        (1, 10, 1, 1, 1.0),
        (1, 11, 1, 1, 1.0),
        (3, 12, 1, 1, 1.0),
        (4, 11, 1, 1, 1.0),
        (4, 13, 2, 2, 1.0),
    ]
    assert_rows_equal(find_contamination(docs_df, benchmark_df), expected)
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df, min_words=1),
        [*expected, (2, 12, 1, 1, 1.0)],
    )
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(2,)])

    pq.write_table(
        docs_df.select("doc_id", "text").toArrow(), tmp_path / "documents.parquet"
    )
    pq.write_table(benchmark_df.toArrow(), tmp_path / "benchmark.parquet")
    assert_matches_definition(spark, queries.benchmark_leaks, str(tmp_path))


@pytest.mark.parametrize(
    ("miss_chance", "fewest", "most"), [(0.2, 1600, 1950), (1e-6, 2000, 2000)]
)
def test_false_negative_rate_at_threshold_is_within_bound(miss_chance, fewest, most):
    hashes = np.random.default_rng(17).integers(
        2**64, size=(2000, 404), dtype=np.uint64
    )
    items, texts = (
        Ragged.of(list(np.sort(subset))) for subset in (hashes[:, :16], hashes[:, 4:])
    )
    text_indices, item_indices, overlap_counts = ContainmentIndex(
        items, 0.75, miss_chance
    ).search(texts)
    assert (text_indices == item_indices).all() and (overlap_counts == 12).all()
    assert fewest <= len(text_indices) <= most


def test_empty_inputs_have_no_contamination(spark):
    docs_df = make_documents_df(spark, [(1, "a b c d e")])
    benchmark_df = table(spark, [(1, "a b c d e")], BENCHMARK_SCHEMA)
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert (
        find_contamination(docs_df, table(spark, [], BENCHMARK_SCHEMA)).collect() == []
    )
    assert drop_contaminated(docs_df, table(spark, [], BENCHMARK_SCHEMA)).count() == 1


def test_benchmark_leaks_query_matches_sql_definition(spark, corpus):
    assert_matches_definition(spark, queries.benchmark_leaks, corpus)
