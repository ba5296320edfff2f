"""Queries that run the corpus operators on the ``documents``, ``labels``, ``pages`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import read_table, text_or_empty
from tillhouse.llm.language_model import score_texts
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    build_redaction_edits,
    detect_spans,
)
from tillhouse.llm.quality_classifier import fit_quality_classifier
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.token_counts import count_and_edit
from tillhouse.llm.url_filter import UrlRule, classify_urls, looks_unwanted

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def redacted_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens before and after redacting personal data, and the characters re-encoded."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    redacted = count_and_edit(
        docs.withColumn("edits", build_redaction_edits(detect_spans(text_or_empty()))),
        F.col("edits"),
    )
    return redacted.select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.size("edits").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_redacted"),
        "n_reencoded_chars",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules calibrated for its language."""
    results = apply_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's personal data spans, plus counts and a SHA-256 digest for the mandatory kinds."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    mandatory_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.mandatory
    ]
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in mandatory_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*mandatory_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the explicit rules, falling back to its path template's bad-page rate."""
    return classify_urls(
        read_table(spark, sf_dir, "pages"), looks_unwanted(), URL_RULES
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a backoff model trained on six sevenths of the corpus."""
    return score_texts(
        read_table(spark, sf_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents directly linked to it."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is good quality, training on labels from two thirds of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    classifier = fit_quality_classifier(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
