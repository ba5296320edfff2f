"""Pipeline that turns raw documents into packed training sequences. This file is part of ``tillhouse.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All but
the last preserve the schema of ``docs``. See each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import read_table
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.personal_data import redact_personal_data
from tillhouse.llm.quality_classifier import fit_quality_classifier
from tillhouse.operators.reuse import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Without usable labels, all rows are kept."""
    return fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Null and empty texts never match."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders, and set ``n_chars`` to the new length. A null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1,024-token sequences. A null or empty text yields one EOS token."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed pieces. Each stage's output is materialized as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
