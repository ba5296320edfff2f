import random
from fractions import Fraction

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    assert_matches_definition,
    make_documents_df,
    edge_case_documents,
    prose,
    reference_shingles,
    reference_words,
)
from tillhouse.llm import queries
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.jaccard_space import (
    jaccard_distances,
    assign_voronoi_cells,
    label_connected_components,
)
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_groups(rows, threshold=Fraction(3, 4), width=5):
    shingle_sets = [
        reference_shingles(reference_words(text, lower=True), width) for _, text in rows
    ]

    def is_similar(a, b):
        return a and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if j != i and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for node in frontier for j in neighbors[node]} - visited:
            visited |= frontier
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])


def mutate_text(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = prose(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def test_windows_cover_all_neighbors_and_prune_distant_cells():
    rng = np.random.default_rng(9)
    sets = Ragged.of(
        [
            np.arange(start, start + rng.integers(30, 40))
            for start in rng.integers(200, size=300)
        ]
    )
    assignment = assign_voronoi_cells(sets, sets.take(np.arange(16)), 0.25)
    left, right = np.nonzero(jaccard_distances(sets, sets) <= 0.25)
    assert (assignment.cell[left] != assignment.cell[right]).any()
    assert (assignment.window[left] >> assignment.cell[right] & 1).all()
    assert (
        np.mean([int(bitmask).bit_count() for bitmask in assignment.window])
        < len(set(assignment.cell)) / 2
    )


def test_shuffled_chain_forms_one_connected_component():
    order = np.random.default_rng(1).permutation(200)
    adjacency = np.zeros((201, 201), bool)
    adjacency[order[1:], order[:-1]] = adjacency[order[:-1], order[1:]] = True
    assert label_connected_components(adjacency).tolist() == [0] * 200 + [200]


@pytest.mark.parametrize("leaf_texts", [8, 40, 1024])
def test_groups_and_link_counts_match_brute_force_at_any_recursion_depth(
    spark, leaf_texts
):
    rng = random.Random(10)
    short_text = prose(rng, 80)
    long_text = prose(rng, 400)
    shared_prefix = prose(rng, 60)
    source_words = prose(rng, 300).split()
    texts = [mutate_text(rng, short_text, rng.randrange(6)) for _ in range(150)]
    texts += [mutate_text(rng, long_text, 2) for _ in range(60)] + [
        long_text.upper().replace("É", "é").replace("Ü", "ü")
    ] * 30
    texts += [f"{shared_prefix} {prose(rng, rng.randrange(25))}" for _ in range(60)]
    texts += [" ".join(source_words[start : start + 60]) for start in range(0, 240, 3)]
    texts += [prose(rng, rng.randrange(100)) for _ in range(40)]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), leaf_texts=leaf_texts, block_bytes=50_000
    )
    assert_rows_equal(groups_df.select(*RESULT_COLUMNS), brute_force_groups(rows))


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(2, 5), 2), (Fraction(1), 1)]
)
def test_custom_thresholds_match_brute_force_when_all_shingles_are_frequent(
    spark, threshold, width
):
    rng = random.Random(11)
    rows = [(n, " ".join(rng.choices("abcde", k=rng.randrange(9)))) for n in range(200)]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), float(threshold), width, leaf_texts=32
    )
    assert_rows_equal(
        groups_df.select(*RESULT_COLUMNS), brute_force_groups(rows, threshold, width)
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    rows = edge_case_documents()
    rows += [
        (60, "a b c d e f g"),
        (61, "a b c d e f g h"),
        (62, "ONE"),
        (63, "one  two three four"),
        (64, "one two"),
    ]
    rows += [(None, rows[7][1] + " more"), (65, rows[11][1] + " more")]
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows)).select(*RESULT_COLUMNS),
        brute_force_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(random.Random(12), 50)
    expected_rows = [
        (3, text),
        (3, "another text under that id"),
        (None, "no id"),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    duplicate_rows = [
        (3, text),
        (4, text),
        (5, f"{text} end"),
        (None, text),
        (None, "no id"),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, duplicate_rows + expected_rows)),
        collect_sorted_rows(make_documents_df(spark, expected_rows)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_sql_definition(spark, corpus):
    assert_matches_definition(spark, queries.near_duplicates, corpus)
