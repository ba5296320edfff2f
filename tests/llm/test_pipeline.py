import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.samples import make_documents_df, edge_case_documents, prose, table
from tillhouse.llm.__main__ import main


def write_corpus(spark, data_dir, docs, labels, benchmark_items):
    docs_df = make_documents_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path, tokenizer):
    rng = random.Random(21)
    clean_docs = {n: prose(rng, rng.choice([60, 900])) for n in range(60)}
    low_quality_docs = {
        100 + n: prose(rng, 60).upper().replace(" ", "!! ") for n in range(30)
    }
    benchmark_text = prose(rng, 20)
    message_body = prose(rng, 80)
    # The email address is synthetic.
    injected_docs = {
        200: clean_docs[0],
        201: f"{clean_docs[1]} ba",
        202: f"{prose(rng, 90)} {benchmark_text}",
        203: f"{message_body} jo@shop.test",
    }
    labels = [(n, int(n in clean_docs)) for n in clean_docs | low_quality_docs if n % 3]
    data_dir = write_corpus(
        spark,
        tmp_path,
        (clean_docs | low_quality_docs | injected_docs).items(),
        labels,
        [(0, benchmark_text)],
    )

    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, data_dir).orderBy("doc_id", "piece").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == clean_docs | {203: f"{message_body} <EMAIL>"}


def test_stages_preserve_schema_for_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, edge_case_documents(), [(None, None)], [(None, None)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
    assert docs_df.where("piece = 0").count() == len(set(edge_case_documents()))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(1, "a b c d e f"), (2, "other words")],
        [],
        [(7, "a b c d e")],
    )
    main(["benchmark_leaks", data_dir, f"{data_dir}/leaks"])
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/leaks")) == [
        (1, 7, 1, 1, 1.0)
    ]
