import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    prose,
    read_parquet_rows,
    reference_words,
)
from tillhouse.llm import language_model, queries
from tillhouse.llm.automaton import BackoffAutomaton, NGrams, Smoothing, tokenize
from tillhouse.llm.language_model import score_texts

BOUNDARY = " "


def reference_scores(rows, is_held_out, order):
    """Compute expected scores by applying the interpolation formula to each token, without the automaton."""

    def get_ngrams(text):
        tokens = [BOUNDARY, *reference_words(text, lower=True), BOUNDARY]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngram in get_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    unigram_mass = len(train_ngrams) + sum(len(ngram) == 1 for ngram in counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_mass
        mass = Smoothing().mass(counts[ngram[:-1]])
        return (counts[ngram] + mass * probability(ngram[1:])) / (
            counts[ngram[:-1]] + mass
        )

    for doc_id, text in rows:
        doc_ngrams = get_ngrams(text)
        unigram_score, score = (
            sum(math.log10(probability(ngram[start:])) for ngram in doc_ngrams)
            for start in (-1, 0)
        )
        n_in_vocab = sum(ngram[-1:] in counts for ngram in doc_ngrams)
        yield doc_id, is_held_out(doc_id), len(doc_ngrams), n_in_vocab, len(
            train_ngrams
        ), unigram_score, score


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_sharded_automaton_matches_reference_scores(spark, order):
    rng = random.Random(order)
    rows = edge_case_documents() + [
        (200 + n, " ".join(rng.choices("abcAB", k=rng.randrange(300))))
        for n in range(60)
    ]
    scored_df = score_texts(
        make_documents_df(spark, rows),
        F.pmod("doc_id", F.lit(3)) == 0,
        order,
        block_bytes=50_000,
    )
    assert_rows_equal(
        scored_df,
        reference_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
        ),
    )


def test_duplicate_rows_are_all_counted_without_block_skew(spark, bound_rows):
    rows = (
        [(None, None)] * 1000
        + [(1, "a b a")] * 1000
        + [(i, f"a {i % 9} b") for i in range(1000)]
    )
    bound_rows(language_model, "_score_block", 300)
    scored_df = score_texts(
        make_documents_df(spark, rows), F.col("doc_id") == 2, block_bytes=6000
    )
    assert_rows_equal(scored_df, reference_scores(rows, lambda doc_id: doc_id == 2, 2))


def test_probabilities_sum_to_one_in_every_reachable_state():
    tokens = tokenize(
        pa.array([prose(random.Random(8), 300), "a b a b a c", "unknown"])
    )
    ngrams = NGrams(tokens, 3)
    counts = ngrams.counts(np.repeat([True, True, False], tokens.sizes))
    unigram_counts = counts[ngrams.levels[0]]
    automaton = BackoffAutomaton(
        ngrams,
        counts,
        unigram_counts.sum() + np.count_nonzero(unigram_counts) + 1,
        Smoothing(),
    )
    word_ids = np.arange(1, ngrams.n_words)
    for state in np.unique(automaton.arc_target):
        _, log_probs = automaton.step(np.full(len(word_ids), state), word_ids)
        assert (10**log_probs).sum() == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    assert_rows_equal(
        score_texts(make_documents_df(spark, [(1, "a b")]), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert score_texts(make_documents_df(spark, []), F.lit(False)).collect() == []


def test_held_out_likelihood_exceeds_unigram_baseline(spark, corpus):
    rows = read_parquet_rows(corpus, "documents", "doc_id", "text")
    expected = list(
        reference_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2, 2
        )
    )
    assert_rows_equal(queries.language_model_scores(spark, corpus), expected)
    assert (
        sum(
            score - unigram_score
            for _, held_out, *_, unigram_score, score in expected
            if held_out
        )
        > 0
    )
