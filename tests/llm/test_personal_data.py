"""All addresses, numbers and accounts in these tests are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    read_parquet_rows,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.personal_data import find_personal_data, redact_personal_data


def is_card(match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(spark, texts):
    rows = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .select("doc_id", "spans")
        .collect()
    )
    return [spans for _, spans in sorted(rows)]


def test_spans_match_reference_patterns_on_random_text(spark):
    rng = random.Random(7)
    fragments = [
        "1",
        "25",
        "255.",
        "256.",
        "007.",
        "0.",
        ".",
        "-",
        " ",
        "+",
        "+1 ",
        "(",
        ")",
        "@",
        "a",
        "b.c",
        "%",
        "_",
    ]
    fragments += [
        "é",
        "\U0001f9f8",
        "\n",
        "4111 1111 1111 1111",
        "5550100",
        "x@y.z",
        "1.2.3.4",
        "99999999999999999999.",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    detected_kinds = set()
    for text, spans in zip(texts, spans_by_id(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RECOGNIZERS
        ] == reference_spans(text), repr(text)
        detected_kinds |= {span.kind for span in spans}
    assert detected_kinds >= set(REFERENCE_RECOGNIZERS)


def test_additional_pii_kinds_depend_on_validators_and_context(spark):
    cases = {
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to <IBAN> now",
        "Pay to GB82WEST12345698765432.": "Pay to <IBAN>.",
        "Pay to GB83WEST12345698765432.": None,
        "Their SSN is 078-05-1120.": "Their SSN is <SSN>.",
        "Their SSN is 000-05-1120.": None,
        "Part 078-05-1120 is in stock": None,
        "Call (212) 555-0142 today": "Call <LOCAL_PHONE> today",
        "It sold 212 555 0142 times": None,
        "Call about invoice 212-555-0142": None,
        "Call +1 (212) 555-0142 today": "Call <PHONE> today",
        "Visa 4111 1111 1111 1111 12/29": "Visa <LEADING_CARD> 12/29",
        "Visa 4111 1111 1111 1112": None,
    }
    redacted_df = redact_personal_data(
        table(spark, [(text, text) for text in cases], "before string, text string")
    )
    assert dict(collect_sorted_rows(redacted_df)) == {
        before: after or before for before, after in cases.items()
    }


def test_context_words_adjust_score_without_dropping_mandatory_kinds(spark):
    texts = [
        "client IP 10.1.2.3",
        "at 10.1.2.3",
        "Version 10.1.2.3",
        "client" + " " * 50 + "10.1.2.3",
        "ship 10.1.2.3",
    ]
    assert [span.score for (span,) in spans_by_id(spark, texts)] == [
        0.9,
        0.6,
        0.3,
        0.6,
        0.6,
    ]


def test_context_window_is_not_truncated_by_adjacent_matches(spark):
    emoji_padding = "\U0001f9f8" * 24
    cases = {
        "SSN: 078-05-1120, 219-09-9999": "SSN: <SSN>, <SSN>",
        "078-05-1120, 219-09-9999 (SSN)": "<SSN>, <SSN> (SSN)",
        "Call (212) 555-0142 or (212) 555-0143": "Call <LOCAL_PHONE> or <LOCAL_PHONE>",
        f"SSN 078-05-1120 {emoji_padding}219-09-9999": f"SSN <SSN> {emoji_padding}<SSN>",
        f"SSN 078-05-1120 {emoji_padding} 219-09-9999": f"SSN <SSN> {emoji_padding} 219-09-9999",
    }
    redacted_df = redact_personal_data(
        table(spark, [(text, text) for text in cases], "before string, text string")
    )
    assert dict(collect_sorted_rows(redacted_df)) == cases


def test_redacts_overlapping_spans_and_preserves_surrounding_text(spark):
    cases = {
        "\ufeff\U0001f9f8 a@b.cd\ufeffé 1.2.3.4": "\ufeff\U0001f9f8 <EMAIL>\ufeffé <IP>",
        "me@10.0.0.1.example.org!": "<EMAIL>!",
        "+1 212 555 0142@fax.example.org": "<PHONE><EMAIL>",
    }
    redacted_df = redact_personal_data(
        table(spark, [(text, text) for text in cases], "before string, text string")
    )
    assert dict(collect_sorted_rows(redacted_df)) == cases


def test_scales_to_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " @",
        "7" * 500_000,
        "1 " * 250_000,
        "a@" + "b." * 200_000,
        "é 10.0.0.1, " * 20_000,
    ]
    spans = spans_by_id(spark, texts)
    assert [len(doc_spans) for doc_spans in spans] == [0, 0, 0, 1, 20_000]
    assert [span[:3] for span in spans[-1]] == reference_spans(texts[-1])
    assert (
        redact_personal_data(make_documents_df(spark, [(1, texts[-1])])).first().text
        == "é <IP>, " * 20_000
    )


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs_df = make_documents_df(spark, edge_case_documents())
    assert_rows_equal(redact_personal_data(docs_df), collect_sorted_rows(docs_df))
    assert collect_sorted_rows(
        find_personal_data(docs_df).select("spans").distinct()
    ) == [([],)]
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_corpus_query_matches_reference_without_python_udfs_or_shuffle(
    spark, corpus, capsys
):
    expected = []
    for doc_id, text in read_parquet_rows(corpus, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = queries.personal_data_spans(spark, corpus)
    filtered_spans = F.filter(
        F.split("spans", ","),
        lambda span: F.substring_index(span, ":", 1).isin(*REFERENCE_RECOGNIZERS),
    )
    assert_rows_equal(
        result_df.withColumn("spans", F.array_join(filtered_spans, ",")), expected
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
