"""Heuristic quality rules with cutoffs calibrated by Learn then Test (Angelopoulos et al., 2021).

All cutoffs tighten together over a fixed sequence of levels. In each stratum, an exact binomial test on the labelled
holdout checks each level in order against the null hypothesis "more than ``risk`` of the good documents are rejected",
stopping at the first level where the null can't be rejected. Fixed-sequence testing needs no correction across levels,
and ``1 - confidence`` is Bonferroni-corrected across strata. With that confidence, the risk bound holds simultaneously
for every certified level in every stratum, so it is safe to select the one with the fewest holdout errors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Ragged, concat_ranges, splitmix64
from tillhouse.llm.frames import limit_arrow_batch_size
from tillhouse.llm.words import (
    WHITESPACE,
    ascii_char_mask,
    shingles,
    slice_texts,
    split_words,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reuse import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
STRICTEST_LEVEL = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
    "n_stutters",
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose ``count / per`` ratio reaches a cutoff, which decreases from ``lenient`` to ``strict``."""

    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the linearly interpolated cutoff for a strictness level."""
        return self.lenient - level * (self.lenient - self.strict) / STRICTEST_LEVEL

    def first_level(self) -> Column:
        """Return the lowest level that rejects the text, or ``STRICTEST_LEVEL + 1`` if none does."""
        ratio = F.col(self.count) / F.greatest(F.col(self.per), F.lit(1))
        level = F.ceil(
            (self.lenient - ratio) * STRICTEST_LEVEL / (self.lenient - self.strict)
        )
        return F.least(F.greatest(level, F.lit(0)), F.lit(STRICTEST_LEVEL + 1))


RULES = {
    "symbols": QualityRule("n_symbols", "word_chars", 0.2, 0.01),
    "capitals": QualityRule("n_capitals", "word_chars", 0.7, 0.1),
    "letterless_words": QualityRule("n_letterless_words", "n_words", 0.7, 0.1),
    "stutters": QualityRule("n_stutters", "n_words", 0.6, 0.1),
    "repeated_lines": QualityRule("n_dup_lines", "n_lines", 0.9, 0.3),
    "word_length": QualityRule("word_chars", "n_words", 30, 8),
}


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Evaluate the quality rules on each row of ``docs`` (``doc_id``, ``text`` and the ``stratum`` column).

    Output columns: ``doc_id``, ``stratum``, the counts from :func:`compute_text_stats`, ``base_failed`` (under 20
    words, or over 30% of words in repeated n-grams), ``failed_rules``, the stratum's ``cutoffs`` and ``kept``.
    ``labels`` (``doc_id``, ``quality`` 0 or 1) is the holdout. The guarantee covers good texts that pass the base
    check and follow the holdout's distribution.

    A stratum with too few labels to certify any level gets null cutoffs and only the base check. Null strata form one
    stratum. A null or empty text has all-zero counts and fails the base check; long texts are not truncated.
    Duplicate rows are each evaluated, but the holdout is deduplicated by text and excludes texts with null or
    conflicting labels. A ratio equal to its cutoff fails. Other columns are ignored, and empty input produces empty
    output.
    """
    stats = materialize(compute_text_stats(docs, stratum))
    levels = calibrate_levels(stats, labels, risk, confidence, rules)
    # Wrap the stratum in an array to make the join null-safe.
    join_key = F.array("stratum").alias("key")
    results = join_lookup(
        stats.select("*", join_key),
        levels.select(join_key, "level", "cutoffs"),
        ["key"],
        "left",
    )
    failures = [
        F.when(rule.first_level() <= F.col("level"), name)
        for name, rule in rules.items()
    ]
    results = results.withColumn("failed_rules", F.array_compact(F.array(*failures)))
    passed = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return results.select(
        "doc_id",
        "stratum",
        *COUNT_COLUMNS,
        "base_failed",
        "failed_rules",
        "cutoffs",
        passed.alias("kept"),
    )


def compute_text_stats(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, ``base_failed`` and the following counts for each text.

    ``n_words`` (split on ASCII whitespace) and their ``word_chars``; ``n_symbols``; ``n_capitals`` (A to Z);
    ``n_lines`` (non-blank) and ``n_dup_lines`` (duplicates of an earlier line); ``n_repeat_words`` (words in any
    repeated 8-gram); ``n_letterless_words``; ``n_stutters`` (words identical to the previous word).
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_batch_stats(text_slice) for text_slice in slice_texts(texts)]
        )

    limit_arrow_batch_size(docs)
    nested_stats = docs.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
        compute_counts("text").alias("counts"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    stats = nested_stats.select("doc_id", "stratum", "text_hash", "counts.*")
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_levels(
    stats: DataFrame,
    labels: DataFrame,
    risk: float,
    confidence: float,
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Calibrate each labelled ``stratum`` of :func:`compute_text_stats`, returning ``n_good``, ``level`` and ``cutoffs``."""
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    first_level = F.array_min(
        F.array(*[rule.first_level() for rule in rules.values()])
    ).alias("first_level")
    eligible_docs = stats.where(~F.col("base_failed")).select(
        "doc_id", "stratum", "text_hash", first_level
    )
    label_bounds = labels.groupBy("doc_id").agg(
        F.min("quality").alias("low"), F.max("quality").alias("high")
    )
    histogram = materialize(
        join_lookup(eligible_docs, label_bounds, ["doc_id"])
        .groupBy("stratum", "text_hash", "first_level")
        .agg((F.min("low") == 1).alias("good"), (F.max("high") == 0).alias("bad"))
        .groupBy("stratum", "first_level")
        .agg(F.count_if("good").alias("good"), F.count_if("bad").alias("bad"))
    )
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)

    def calibrate_stratum(counts: pa.Table) -> pa.Table:
        good, bad = (
            np.bincount(counts["first_level"], counts[name], STRICTEST_LEVEL + 2)
            for name in ("good", "bad")
        )
        level = pa.array([_select_best_level(good, bad, risk, alpha)], pa.int32())
        return pa.table(
            {
                "stratum": counts["stratum"][:1],
                "n_good": [int(good.sum())],
                "level": level,
            }
        )

    levels = histogram.groupBy("stratum").applyInArrow(
        calibrate_stratum, "stratum string, n_good long, level int"
    )
    cutoffs = F.struct(
        *[rule.cutoff(F.col("level")).alias(name) for name, rule in rules.items()]
    )
    return levels.withColumn("cutoffs", F.when(F.col("level").isNotNull(), cutoffs))


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial probability of at most ``successes`` in ``trials``."""
    k = np.arange(successes)
    log_ratios = np.log((trials - k) / (k + 1) * probability / (1 - probability))
    log_pmf = trials * np.log1p(-probability) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return float(np.exp(np.logaddexp.reduce(log_pmf)))


def _select_best_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, alpha: float
) -> int | None:
    """Return the certified level with the fewest errors, if any. Ties use the median to leave a margin on both sides."""
    good_rejected = np.cumsum(good_counts)
    bad_rejected = np.cumsum(bad_counts)
    errors = []
    for level in range(STRICTEST_LEVEL + 1):
        if (
            binomial_cdf(int(good_rejected[level]), int(good_rejected[-1]), risk)
            > alpha
        ):
            break
        errors.append(good_rejected[level] + bad_rejected[-1] - bad_rejected[level])
    best_levels = [level for level, count in enumerate(errors) if count == min(errors)]
    return best_levels[(len(best_levels) - 1) // 2] if best_levels else None


def _compute_batch_stats(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    hashes = words.hashes
    utf8 = words.utf8
    data = words.utf8.values
    lines = [
        [line for line in (text or "").split("\n") if line.strip(WHITESPACE)]
        for text in texts.to_pylist()
    ]
    is_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    letter_counts = Ragged(data, np.append(words.starts, len(data))).totals(is_letter)
    doc_word_keys = hashes.values + splitmix64(hashes.owners())
    counts = {
        "n_words": hashes.sizes,
        "word_chars": utf8.totals(
            (data & 0xC0 != 0x80) & ~ascii_char_mask(data, WHITESPACE)
        ),
        "n_symbols": utf8.totals(ascii_char_mask(data, SYMBOLS)),
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": hashes.totals(_flag_repeated_ngrams(hashes)),
        "n_lines": [len(doc_lines) for doc_lines in lines],
        "n_capitals": utf8.totals(data - np.uint8(ord("A")) < 26),
        "n_letterless_words": hashes.totals(letter_counts == 0),
        "n_stutters": hashes.totals(np.diff(doc_word_keys, prepend=np.uint64(0)) == 0),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _flag_repeated_ngrams(words: Ragged) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    ngrams = shingles(words, REPEAT_WINDOW)
    is_duplicate = pd.Index(ngrams.values + splitmix64(ngrams.owners())).duplicated(
        keep=False
    )
    starts = concat_ranges(words.offsets[:-1], ngrams.sizes)[is_duplicate]
    mask = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
