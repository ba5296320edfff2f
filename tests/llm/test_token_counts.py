import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    awkward,
    make_documents_df,
    edge_case_documents,
    prose,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.bpe import Encoder, read_tokenizer
from tillhouse.llm.frames import read_table
from tillhouse.llm.personal_data import redact_personal_data
from tillhouse.llm.token_counts import (
    CountTree,
    apply_edits,
    count_and_edit,
    count_tokens,
)

EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"


def test_segmented_encoding_matches_full_text_encoding(tokenizer):
    rng = random.Random(2)
    texts = [text for _, text in edge_case_documents()] + [
        awkward(rng, rng.randrange(30)) for _ in range(3000)
    ]
    texts += [
        f"a {chr(codepoint)}b{chr(codepoint)} 1{chr(codepoint)}  .{chr(codepoint)}'s"
        for codepoint in range(0x3100)
    ]
    token_ids = Encoder(read_tokenizer()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert (
            token_ids[i].tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), repr(text)


def test_rejects_context_dependent_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_counts_edge_case_rows_and_preserves_other_columns(spark, tokenizer):
    counts_df = count_tokens(make_documents_df(spark, edge_case_documents()))
    expected = [
        (doc_id, len(tokenizer.encode(text or "")), "extra")
        for doc_id, text in edge_case_documents()
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "block"), expected)


def test_counts_and_trees_match_full_reencoding_after_edit_batches(spark, tokenizer):
    rng = random.Random(3)
    rows = []
    expected_texts = []
    for doc_id in range(400):
        generate_text = rng.choice([prose, awkward])
        text = original = generate_text(rng, rng.choice([0, 5, 120, 400]))
        edit_batches = []
        for _ in range(3):
            starts = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randrange(12)))
            )
            max_ends = [*starts[1:], len(text)]
            ends = [
                min(start + rng.choice([0, 1, 2, 300]), max_end)
                for start, max_end in zip(starts, max_ends)
            ]
            edit_batches.append(
                [
                    (*span, awkward(rng, rng.choice([0, 1, 1, 3, 400])))
                    for span in zip(starts, ends)
                ]
            )
            for start, end, replacement in reversed(edit_batches[-1]):
                text = text[:start] + replacement + text[end:]
        rows.append((doc_id, original, edit_batches))
        expected_texts.append(text)

    counts_df = count_tokens(
        table(spark, rows, f"doc_id long, text string, waves array<{EDITS_SCHEMA}>")
    )
    for batch_index in range(3):
        counts_df = apply_edits(counts_df, F.col("waves")[batch_index])
    for row in counts_df.drop("waves").collect():
        assert (row.text, row.n_tokens) == (
            expected_texts[row.doc_id],
            len(tokenizer.encode(expected_texts[row.doc_id])),
        )
        tree, start = CountTree.from_bytes(row.token_tree), 0
        assert (tree.nodes == CountTree.over(tree.leaves).nodes).all()
        for n_chars, n_tokens in tree.leaves.tolist():
            assert len(tokenizer.encode(row.text[start : start + n_chars])) == n_tokens
            start += n_chars


def test_edit_in_long_text_reencodes_only_nearby_characters(spark, tokenizer):
    text = prose(random.Random(4), 50_000)
    docs_df = table(
        spark,
        [(text, [(123_456, 123_460, " new words ")])],
        f"text string, edits {EDITS_SCHEMA}",
    )
    edited_row = apply_edits(count_tokens(docs_df), F.col("edits")).first()
    assert edited_row.n_tokens == len(tokenizer.encode(edited_row.text))
    assert 0 < edited_row.n_reencoded_chars < 250


def test_handles_null_out_of_range_and_overlapping_edits(spark, tokenizer):
    cases = [
        (None, None, None),
        (None, [None], None),
        (None, [(5, 9, "born")], "born"),
        ("same", [], "same"),
        ("same", [(None, 2, "x"), (1, None, "x")], "same"),
        ("all gone", [(-4, 99, None)], ""),
        ("ab", [(1, 1, "x"), (1, 1, "y"), (0, -3, ">")], ">axyb"),
        ("overlap", [(2, 6, "2"), (0, 4, "1")], "12p"),
    ]
    counts_df = count_tokens(
        table(spark, [case[:2] for case in cases], f"text string, edits {EDITS_SCHEMA}")
    )
    expected = [(text, len(tokenizer.encode(text or ""))) for *_, text in cases]
    for df in (
        counts_df,
        counts_df.withColumn("token_tree", F.lit(None).cast("binary")),
    ):
        assert_rows_equal(
            apply_edits(df, F.col("edits")).select("text", "n_tokens"), expected
        )
    assert (
        apply_edits(
            count_tokens(make_documents_df(spark, [])), F.lit(None).cast(EDITS_SCHEMA)
        ).collect()
        == []
    )


def test_count_and_edit_matches_chained_steps_in_single_udf_pass(spark):
    edit_cases = [
        None,
        [],
        [None],
        [(3, 9, " new words ")],
        [(0, 2, None), (None, 1, "x"), (40, 41, "é")],
    ]
    rows = [
        (*row, edits, "clash") for row in edge_case_documents() for edits in edit_cases
    ]
    docs_df = table(
        spark, rows, f"doc_id long, text string, edits {EDITS_SCHEMA}, n_tokens string"
    ).coalesce(2)
    chained_df = apply_edits(
        count_tokens(docs_df).withColumn("n_tokens_before", F.col("n_tokens")),
        F.col("edits"),
    )
    fused_df = count_and_edit(docs_df, F.col("edits"))
    assert_rows_equal(
        fused_df, collect_sorted_rows(chained_df.select(*fused_df.columns))
    )
    assert (
        fused_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert count_and_edit(docs_df.limit(0), F.col("edits")).collect() == []


def test_counts_before_and_after_redaction(spark, corpus, tokenizer):
    docs_df = read_table(spark, corpus, "documents").withColumn("before", F.col("text"))
    expected = [
        (row.doc_id, len(tokenizer.encode(row.before)), len(tokenizer.encode(row.text)))
        for row in redact_personal_data(docs_df).collect()
    ]
    counts_df = queries.redacted_token_counts(spark, corpus)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens", "n_tokens_redacted"), expected
    )
