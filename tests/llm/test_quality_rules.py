import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    prose,
    read_parquet_rows,
    table,
    reference_words,
)
from tillhouse.llm import queries
from tillhouse.llm.frames import read_table
from tillhouse.llm.quality_rules import (
    QualityRule,
    apply_quality_rules,
    binomial_cdf,
    calibrate_levels,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def reference_base_counts(doc_id, text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_binomial_cdf_matches_exact_sum():
    for successes, trials in ((0, 0), (0, 59), (3, 200), (60, 1000), (7, 7)):
        expected = sum(
            math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
            for k in range(successes + 1)
        )
        assert binomial_cdf(successes, trials, 0.05) == pytest.approx(expected)


def test_edge_case_rows_get_metrics_and_only_base_check_without_usable_labels(spark):
    rows = [
        *edge_case_documents(),
        (50, "a\n\n\na\n a\na\r\n \n \na"),
        (51, "x " * 8),
        (52, "x " * 9),
    ]
    labels_df = table(
        spark, [(6, 1), (6, 0), (7, None), (None, 1), (999, 1)], LABELS_SCHEMA
    )
    for case_labels_df in (labels_df, labels_df.limit(0)):
        result_df = apply_quality_rules(make_documents_df(spark, rows), case_labels_df)
        expected = [
            (*counts, not counts[-1], None)
            for counts in (reference_base_counts(*row) for row in rows)
        ]
        assert_rows_equal(result_df.select(*BASE_COLUMNS, "kept", "cutoffs"), expected)
    assert apply_quality_rules(make_documents_df(spark, []), labels_df).collect() == []


def test_corpus_metrics_match_reference_implementation(spark, corpus):
    expected = [
        reference_base_counts(*row)
        for row in read_parquet_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        queries.quality_verdicts(spark, corpus).select(*BASE_COLUMNS), expected
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    rng, rows, label_rows = random.Random(6), [], []
    for lang, n_good, uppercase_is_good in (
        (None, 150, False),
        ("loud", 150, True),
        ("rare", 20, False),
    ):
        for i in range(n_good + 10):
            text = prose(rng, 30)
            rows.append(
                (
                    len(rows),
                    text.upper() if uppercase_is_good or i >= n_good else text,
                    lang,
                )
            )
            label_rows.append((len(label_rows), int(i < n_good)))
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    result_df = apply_quality_rules(docs_df, table(spark, label_rows, LABELS_SCHEMA))
    assert (
        collect_sorted_rows(
            result_df.where("NOT kept").select("stratum", "failed_rules")
        )
        == [(None, ["capitals"])] * 10
    )


def test_false_rejection_bound_holds_simultaneously_across_strata(spark):
    # The ratio is uniformly distributed for good documents, so the false rejection rate is 1 - cutoff.
    # Bad documents push calibration towards the strictest cutoff.
    metrics_df = spark.range(300_000).select(
        F.col("id").alias("doc_id"),
        (F.col("id") % 100).cast("string").alias("stratum"),
        F.col("id").alias("text_hash"),
        F.lit(False).alias("base_failed"),
        F.pmod(F.xxhash64("id"), F.lit(10**6)).alias("marks"),
        F.lit(10**6).alias("size"),
    )
    labels_df = metrics_df.select(
        "doc_id", (F.col("doc_id") < 60_000).cast("int").alias("quality")
    )
    calibrated_df = calibrate_levels(
        metrics_df,
        labels_df,
        0.1,
        0.95,
        {"marks": QualityRule("marks", "size", 1.0, 0.8)},
    )
    false_rejection_rates = [
        1 - cutoff
        for (cutoff,) in collect_sorted_rows(calibrated_df.select("cutoffs.marks"))
    ]
    assert len(false_rejection_rates) == 100
    assert 0.02 < min(false_rejection_rates) and max(false_rejection_rates) <= 0.1


def test_keeps_good_and_drops_bad_held_out_documents(spark, large_corpus):
    docs_df, labels_df = (
        read_table(spark, large_corpus, name) for name in ("documents", "labels")
    )
    result_df = apply_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    held_out_df = result_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1
