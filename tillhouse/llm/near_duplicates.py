"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. :mod:`neighbourhoods` builds candidate regions from texts that share rare shingles,
:mod:`voronoi_join` finds all similar pairs within those regions, and connected components turn the pairs into groups.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    estimate_num_partitions,
    checkpoint_and_clean_shuffle,
    text_or_empty,
    unique_column_name,
    limit_arrow_batch_size,
)
from tillhouse.llm.neighbourhoods import build_candidate_regions, profile_texts
from tillhouse.llm.tallies import BLOCK_BYTES
from tillhouse.llm.voronoi_join import LEAF_TEXTS, join_regions
from tillhouse.operators.components import label_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reuse import stored

_KEY_BYTES = 16


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    leaf_texts: int = LEAF_TEXTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    Each text is represented by its set of ``width``-word shingles, with A-Z lowercased; a shorter text is one shingle.
    Two rows are linked if their Jaccard similarity is at least ``threshold``. Output columns: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ID in the connected component), ``n_links`` (links to other rows),
    ``representative`` (true for the text with that smallest ID) and ``text_key`` (a digest of the text).
    ``leaf_texts`` and ``block_bytes`` control task size and don't affect the result. Shingles are 64-bit hashes.

    A text that is null or has no words has no shingles or links and is its own representative. Long texts are not
    truncated. Duplicate rows are linked like any other exact duplicates. Rows that share an ID are separate documents,
    and null IDs sort last. Extra columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be at least 1")
    limit_arrow_batch_size(docs)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    keyed_docs = docs.select(
        "doc_id", _text_key().alias("key"), text_or_empty().alias("text")
    )
    doc_metadata = stored(
        keyed_docs.select("doc_id", "key", F.octet_length("text").alias("bytes"))
    )
    texts = doc_metadata.groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )

    n_blocks = estimate_num_partitions(
        doc_metadata, F.col("bytes") + _KEY_BYTES, block_bytes
    )
    profiles = checkpoint_and_clean_shuffle(
        profile_texts(keyed_docs.select("key", "text"), min_similarity, width, n_blocks)
    )
    texts = stored(texts.join(profiles.select("key", "n_shingles"), "key"))
    sets = profiles.where(F.col("shingles").isNotNull()).select("key", "shingles")
    edges = stored(
        join_regions(
            build_candidate_regions(profiles).join(texts, "key"),
            sets,
            min_similarity,
            leaf_texts,
        )
    )

    is_empty = F.col("n_shingles") == 0
    is_representative = (F.col("key") == F.col("leader.key")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("leader.first_id"))
    return join_lookup(doc_metadata, _with_components(texts, edges), ["key"]).select(
        "doc_id",
        "n_shingles",
        F.when(is_empty, F.col("doc_id"))
        .otherwise(F.col("leader.first_id"))
        .alias("component_id"),
        F.when(is_empty, 0)
        .otherwise(F.zeroifnull("n_links") + F.col("copies") - 1)
        .alias("n_links"),
        (is_empty | is_representative).alias("representative"),
        F.col("key").alias("text_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`near_duplicate_groups` group, preserving all columns."""
    # Packing the ID and text digest into one non-null struct lets the join and deduplication share a shuffle.
    join_key = unique_column_name(docs)
    groups = near_duplicate_groups(docs, threshold, width)
    representatives = groups.where("representative").select(
        F.struct("doc_id", "text_key").alias(join_key)
    )
    keyed_docs = docs.withColumn(
        join_key, F.struct("doc_id", _text_key().alias("text_key"))
    )
    return (
        keyed_docs.join(representatives, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _text_key() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 2 * _KEY_BYTES))


def _with_components(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each text's ``n_links`` (links to rows of other texts) and ``leader`` (its component's representative)."""
    labels = label_components(
        edges.select(F.col("key").alias("a"), F.col("partner").alias("b"))
    ).toDF("key", "label")
    degrees = edges.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    labelled = texts.join(labels, "key", "left").join(degrees, "key", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "key"))
    sort_key = F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "key")
    return join_lookup(
        labelled,
        labelled.groupBy("label").agg(F.min(sort_key).alias("leader")),
        ["label"],
    )
