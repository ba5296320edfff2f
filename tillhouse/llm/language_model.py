"""Score each text with an n-gram language model trained on the same corpus.

The model is never pruned or collected on one node. Its counts are sharded, and each block of texts fetches the counts
for its own n-grams, builds the reachable part of the backoff automaton, and traverses it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.automaton import (
    BackoffAutomaton,
    NGrams,
    Smoothing,
    is_unigram,
    tokenize,
)
from tillhouse.llm.frames import (
    hash_partition_id,
    text_or_empty,
    limit_arrow_batch_size,
)
from tillhouse.llm.repeats import salt_repeated_rows
from tillhouse.llm.tallies import (
    BLOCK_BYTES,
    sum_shard_counts,
    compute_block_totals,
    decode_block_totals,
    shard_key_counts,
)

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_ROW_BYTES = 32


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the log10 probability of each row of ``docs`` (``doc_id``, ``text``), training on rows not ``held_out``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Output columns: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (corpus total), ``base_score``
    (unigram model with add-one smoothing) and ``score`` (n-grams of up to ``order`` tokens).

    Null or empty texts contain only the end token, and long texts are not truncated. Duplicate rows are each used for
    training and scored; heavily duplicated rows are salted across blocks. A row is used for training unless
    ``held_out`` is true. With no training data, every token is out of vocabulary and scores 0. Extra columns are
    ignored, and empty input gives empty output. N-grams are identified by 64-bit hashes.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    limit_arrow_batch_size(docs)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    texts, total_bytes = salt_repeated_rows(
        texts, F.octet_length("text") + _ROW_BYTES, block_bytes
    )
    n_blocks = total_bytes // block_bytes + 1
    blocks = texts.withColumn(
        "block", hash_partition_id(n_blocks, "doc_id", "text", "copy")
    ).drop("copy")

    def count_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = tokenize(block["text"])
        ngrams = NGrams(tokens, order)
        nodes = ngrams.by_key()
        return (
            ngrams.key[nodes],
            ngrams.counts(np.repeat(~block["held_out"].to_numpy(), tokens.sizes))[
                nodes
            ],
        )

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, order, smoothing)

    sharded_counts = shard_key_counts(blocks, count_ngrams, n_blocks, np.uint64)
    block_totals = compute_block_totals(sharded_counts, np.uint64).withColumn(
        "corpus", _compute_corpus_size(sharded_counts).scalar()
    )
    return (
        blocks.groupBy("block")
        .cogroup(block_totals.groupBy("block"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )


def _compute_corpus_size(sharded_counts: DataFrame) -> DataFrame:
    """Return a single row with one array column holding the training token count and the vocabulary size."""

    def count_unigrams(shard: pa.Table) -> pa.Table:
        keys, totals, _ = sum_shard_counts(shard, np.uint64)
        counts = totals[is_unigram(keys)]
        return pa.table(
            {"tokens": [int(counts.sum())], "words": [np.count_nonzero(counts)]}
        )

    shard_stats = sharded_counts.groupBy("shard").applyInArrow(
        count_unigrams, "tokens long, words long"
    )
    return shard_stats.agg(F.array(F.sum("tokens"), F.sum("words")))


def _score_block(
    block: pa.Table, totals: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    tokens = tokenize(block["text"])
    ngrams = NGrams(tokens, order)
    counts = np.zeros(len(ngrams.key), np.int64)
    counts[ngrams.by_key()] = decode_block_totals(totals)
    train_tokens, vocab_size = totals["corpus"][0].as_py()
    unigram_mass = train_tokens + vocab_size + 1
    word_counts = counts[ngrams.words]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": tokens.sizes,
            "n_known": tokens.totals(word_counts > 0),
            "train_tokens": np.full(len(block), train_tokens),
            "base_score": tokens.totals(np.log10((word_counts + 1) / unigram_mass)),
            "score": tokens.totals(
                BackoffAutomaton(ngrams, counts, unigram_mass, smoothing).walk(
                    ngrams.words
                )
            ),
        }
    )
