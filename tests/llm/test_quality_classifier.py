import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import make_documents_df, edge_case_documents, prose, table
from tillhouse.llm import queries
from tillhouse.llm.frames import read_table
from tillhouse.llm.network import fit_temperature, fit_network
from tillhouse.llm.quality_classifier import fit_quality_classifier
from tillhouse.llm.random_indexing import (
    CONTEXT_DIMENSIONS,
    VOCAB_BUCKETS,
    fit_context_vectors,
    pool_features,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        "the old cat sleeps here",
        "the old dog sleeps here",
        "we fell seven whole floors",
    ]
    vectors = fit_context_vectors(make_documents_df(spark, enumerate(texts * 3)))
    cat, dog, seven = pool_features(pa.array(["cat", "dog", "seven"]), vectors)[
        :, :CONTEXT_DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1)
    assert abs(cat @ seven) < 0.5
    assert (
        fit_context_vectors(make_documents_df(spark, enumerate(texts * 3)).coalesce(1))
        == vectors
    ).all()


def test_distinct_word_ratio_covers_full_text_and_is_length_invariant():
    distinct_words = [f"w{i}" for i in range(300_000)]
    texts = [
        " ".join(distinct_words),
        None,
        "a b a c",
        "",
        "a",
        " ".join(distinct_words[:150_000] + ["same"] * 150_000),
    ]
    vectors = np.zeros((VOCAB_BUCKETS, CONTEXT_DIMENSIONS), np.float32)
    assert pool_features(pa.array(texts), vectors)[:, -3] == pytest.approx(
        [1, 0, 0.75, 0, 1, 0.5], abs=0.005
    )
    assert not pool_features(pa.array([None, ""], pa.string()), vectors).any()


def test_keeps_long_clean_text_and_drops_repetitive_text(spark, large_corpus):
    docs_df, labels_df = (
        read_table(spark, large_corpus, name) for name in ("documents", "labels")
    )
    good_df = docs_df.join(
        labels_df.where("quality = 1").select("doc_id"), "doc_id"
    ).where("lang = 'en'")
    long_text = "\n".join(
        row.text for row in good_df.orderBy("doc_id").select("text").collect()
    )
    assert len(long_text.split()) > 300_000
    repetitive_text = " ".join(long_text.split()[:10] * 30_000)
    filtered_df = fit_quality_classifier(docs_df, labels_df).keep_good(
        make_documents_df(spark, [(1, long_text), (2, repetitive_text)])
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(1,)]


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(13)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-4 * features[:, 0] * features[:, 1]))
    labels = (rng.random(len(features)) < true_probs).astype(int)
    scores = fit_network(features[:8000], labels[:8000]).probabilities(features[8000:])
    assert np.mean(abs(scores - true_probs[8000:])) < 0.03
    assert scores[scores >= 0.5].mean() == pytest.approx(
        labels[8000:][scores >= 0.5].mean(), abs=0.03
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(14)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_labels_and_drops_low_quality_documents(spark):
    rng = random.Random(15)
    good_rows = [(1000 + n, prose(rng, 50)) for n in range(60)]
    bad_rows = [(2000 + n, prose(rng, 50).replace(" ", "$$ ")) for n in range(60)]
    label_rows = [
        (doc_id, int(doc_id < 2000)) for doc_id, _ in good_rows[:40] + bad_rows[:40]
    ] * 2
    labels_df = table(
        spark,
        [*label_rows, (6, 1), (6, 0), (7, None), (None, 1), (5, 7), (99_999, 0)],
        LABELS_SCHEMA,
    )
    classifier = fit_quality_classifier(
        make_documents_df(spark, edge_case_documents() + good_rows + bad_rows),
        labels_df,
        max_examples=70,
    )
    assert_rows_equal(
        classifier.keep_good(make_documents_df(spark, (good_rows + bad_rows) * 2)),
        collect_sorted_rows(make_documents_df(spark, good_rows * 2)),
    )
    scores = dict(
        collect_sorted_rows(
            make_documents_df(spark, edge_case_documents()).select(
                "doc_id", classifier.score()
            )
        )
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == pytest.approx(scores[2])


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_documents_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    classifier = fit_quality_classifier(docs_df, table(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        classifier.keep_good(docs_df).select(classifier.score())
    ) == [(0.5,)] * len(rows)


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    scores_df = queries.quality_scores(spark, corpus).cache()
    labels_df = read_table(spark, corpus, "labels")
    labelled_df = scores_df.join(labels_df, "doc_id")
    keep_rates = dict(
        collect_sorted_rows(
            labelled_df.where("held_out").groupBy("quality").agg(F.avg("predicted"))
        )
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1

    flipped_label = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labelled_df.select("doc_id", flipped_label.alias("quality")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, corpus, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)), collect_sorted_rows(scores_df)
    )
