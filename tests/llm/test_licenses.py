import math
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tests.llm.samples import edge_case_documents, prose, table
from tillhouse.llm.license_matcher import LicenseMatcher
from tillhouse.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tillhouse.llm.licenses import scan_licenses

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template[1]))
}


def match_licenses(*texts):
    return [
        row["license"]
        for row in LicenseMatcher(TEMPLATES, 0.8)
        .match(pa.array(texts, pa.string()))
        .to_pylist()
    ]


def make_files_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    extra_columns = {
        name: F.lit("extra") for name in ("license", "folder", "own", "origin")
    }
    return table(
        spark, rows_with_ids, "doc_id long, repo string, path string, text string"
    ).withColumns(extra_columns)


def test_similarity_matches_tf_idf_cosine_similarity():
    def count_terms(text):
        return Counter(re.findall("[a-z0-9éü]+", text.lower()))

    doc_freq = Counter(
        term
        for term, _ in {
            (term, name) for name, text in TEMPLATES for term in count_terms(text)
        }
    )

    def vectorize(text):
        idf = {
            term: 1 + math.log((1 + len(LONGEST_TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: math.log1p(count) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    rng = random.Random(18)
    template_vectors = [vectorize(text) for _, text in TEMPLATES]
    lines = [
        " ".join([*rng.choices(text.split(), k=12), prose(rng, 2)])
        for _, text in TEMPLATES
    ]
    for line, result in zip(
        lines,
        LicenseMatcher(TEMPLATES, 0.01).match(pa.array(lines)).to_pylist(),
        strict=True,
    ):
        line_vector = vectorize(line)
        max_similarity = max(
            sum(weight * vector.get(term, 0) for term, weight in line_vector.items())
            for vector in template_vectors
        )
        assert result["similarity"] == pytest.approx(max_similarity)


@pytest.mark.parametrize("margin", ["", "# ", " * "])
def test_distinguishes_similar_licenses_in_files_and_headers(margin):
    code = prose(random.Random(19), 300) if margin else ""
    notices = [
        f"Copyright 2020 Jo Doe\nAll rights reserved.\n\n{textwrap.fill(text, 75)}"
        for text in LONGEST_TEMPLATES.values()
    ]
    assert match_licenses(
        *[
            f"{textwrap.indent(text, margin, lambda _: True)}\n{code}"
            for text in notices
        ]
    ) == list(LONGEST_TEMPLATES)


def test_matches_notices_anywhere_and_ignores_incidental_mentions():
    long_text = prose(random.Random(20), 50_000)
    notices = [
        f"{long_text}\n{MIT}\n{long_text}",
        "// SPDX-License-Identifier: Apache-2.0",
        "All rights reserved",
    ]
    assert match_licenses(*notices) == ["MIT", "Apache-2.0", RIGHTS_RESERVED]
    non_matching_texts = [
        "Licensed under the Frobnitz License.",
        "They left MIT and lost their driving license under the sofa.",
    ]
    assert set(
        match_licenses(
            *non_matching_texts, *[text for _, text in edge_case_documents()]
        )
    ) == {None}
    assert match_licenses(None) == [None]


def test_files_inherit_from_nearest_license_file_in_same_repo(spark):
    cases = [
        ("a", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("a", "main.py", "code", "MIT", "inherited", "LICENSE"),
        ("a", "main.py", "code", "MIT", "inherited", "LICENSE"),
        ("a", "lib2/license.py", None, "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            APACHE,
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("a", "lib/LICENSE-MIT", MIT, "MIT", "license_file", "lib/LICENSE-MIT"),
        ("a", "./lib//deep/er/x.py", "", "Apache-2.0", "inherited", "lib/COPYING.txt"),
        ("a", "lib/own.py", f"# {MIT}\ncode", "MIT", "header", "lib/own.py"),
        (
            "a",
            "lib/vendor/LICENSE",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "lib/vendor/LICENSE",
        ),
        (
            "a",
            "lib/vendor/y.py",
            "code",
            "NOASSERTION",
            "inherited",
            "lib/vendor/LICENSE",
        ),
        ("b", "lib/x.py", "code", None, None, None),
        ("a", None, "code", None, None, None),
        ("a", None, MIT, "MIT", "header", None),
        (None, "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        (None, "x.py", "code", None, None, None),
    ]
    scanned_df = scan_licenses(make_files_df(spark, [case[:3] for case in cases]))
    expected = [(doc_id, *case[3:]) for doc_id, case in enumerate(cases)]
    assert_rows_equal(
        scanned_df.select("doc_id", "license", "origin", "license_path"), expected
    )
    assert scan_licenses(make_files_df(spark, [])).collect() == []
