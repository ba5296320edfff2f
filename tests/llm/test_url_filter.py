import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import read_parquet_rows, table
from tillhouse.llm import queries
from tillhouse.llm.path_tree import learn_templates
from tillhouse.llm.url_filter import classify_urls, looks_unwanted


def make_pages_df(spark, labelled_urls):
    rows = [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    extra_columns = {
        name: F.lit("extra")
        for name in ("host", "path", "shape", "verdict", "unwanted")
    }
    return table(spark, rows, "page_id long, url string, bad boolean").withColumns(
        extra_columns
    )


def test_merges_only_branches_with_similar_label_distributions():
    paths = [
        (["en", "{n}"], 2, 98),
        (["de", "{n}"], 1, 30),
        (["tag", "{n}"], 50, 1),
        (["new", "{n}"], 0, 0),
    ]
    templates = {template.pattern: template for template in learn_templates(paths)}
    assert {
        pattern: template.n_labelled for pattern, template in templates.items()
    } == {
        "/(de|en)/{n}": 131,
        "/tag/{n}": 51,
        "/new/{n}": 0,
    }
    host_bad_share = (53 + 4 * 0.2) / (182 + 4)
    assert templates["/new/{n}"].bad_share == pytest.approx(host_bad_share)
    assert templates["/tag/{n}"].bad_share == pytest.approx(
        (50 + 4 * host_bad_share) / (51 + 4)
    )


def test_does_not_merge_branches_with_equal_totals_but_opposite_child_labels():
    paths = [
        (["a", "x"], 30, 0),
        (["a", "y"], 0, 30),
        (["b", "x"], 0, 30),
        (["b", "y"], 30, 0),
    ]
    assert len(list(learn_templates(paths))) == 4


def test_classifies_unlabelled_urls_with_per_host_templates(spark):
    labelled_urls = [
        (f"https://a.test/tag/{'x' * n}/page-{n}", n % 30 > 0) for n in range(1, 61)
    ]
    labelled_urls += [
        (f"https://a.test/post/{n:032x}", n % 30 == 0) for n in range(1, 61)
    ]
    labelled_urls += [
        (f"https://b.test/tag/{'x' * n}/page-{n}", False) for n in range(1, 21)
    ]
    labelled_urls += [("https://c.test/deep/down/one/bad/page", True)]
    expected_by_url = {
        "https://a.test/tag/fresh/page-7?x=1": ("block", "/tag/*/page-{n}"),
        "https://a.test/post/0123456789abcdef0123456789abcdef": ("allow", "/post/{id}"),
        "https://b.test/tag/fresh/page-7": ("allow", "/tag/*/page-{n}"),
        "https://c.test/deep/down/one/bad/page": ("allow", "/*/**"),
        "https://d.test": ("allow", "/"),
    }
    result_df = classify_urls(
        make_pages_df(
            spark, [*[(url, None) for url in expected_by_url], *labelled_urls]
        ),
        F.col("bad"),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df.select("page_id", "verdict", "template")
        )[:5]
    ] == list(expected_by_url.values())


def test_high_cardinality_paths_collapse_to_one_template_counting_all_pages(spark):
    slug = F.translate(
        F.xxhash64(F.col("id") % 3000).cast("string"), "0123456789", "ghijklmnop"
    )
    urls_df = spark.range(30_000).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://h/w/"), slug).alias("url")
    )
    counts_df = (
        classify_urls(urls_df, F.lit(True))
        .groupBy("template", "n_labelled", "verdict")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [("/w/*", 30_000, "block", 30_000)]


def test_blocks_small_bad_section_of_large_host(spark):
    page_id = F.col("id")
    small_section = F.concat(F.lit("s"), F.char(ord("f") + F.floor(page_id / 40)))
    section = (
        F.when(page_id < 40, "casino")
        .when(page_id < 840, small_section)
        .otherwise("news")
    )
    urls_df = spark.range(50_000).select(
        page_id.alias("page_id"), F.concat_ws("/", F.lit("http://h"), section, page_id)
    )
    blocked_df = classify_urls(
        urls_df.toDF("page_id", "url"), F.col("page_id") < 40
    ).where("verdict = 'block'")
    assert collect_sorted_rows(
        blocked_df.groupBy("template", "n_labelled").count()
    ) == [("/casino/{n}", 40, 40)]


def test_splitting_tree_across_tasks_preserves_templates(spark):
    rng = random.Random(5)
    paths = ["/".join(rng.choices("ghijé", k=rng.randrange(4))) for _ in range(120)]
    paths += [f"wide/{'x' * n}" for n in range(1, 200)]
    labelled_urls = []
    for host, path in ((host, path) for host in "ab" for path in dict.fromkeys(paths)):
        bad_share = rng.choice([None, 0.02, 0.02, 0.5, 0.98, 0.98])
        labelled_urls += [
            (f"http://{host}/{path}", bad_share and rng.random() < bad_share)
            for _ in range(rng.randrange(1, 20))
        ]
    unsplit_df = classify_urls(make_pages_df(spark, labelled_urls), F.col("bad"))
    assert {"*2", "*3"} <= {
        row.template.split("/")[-1]
        for row in unsplit_df.collect()
        if row.path.startswith("/wide/")
    }
    assert_rows_equal(
        classify_urls(
            make_pages_df(spark, labelled_urls), F.col("bad"), leaves_per_task=6
        ),
        collect_sorted_rows(unsplit_df),
    )


def test_distinguishes_paths_at_any_depth(spark):
    labelled_urls = []
    for section, is_bad in (("casino", True), ("news", False)):
        labelled_urls += [
            (f"http://h{depth}{'/a' * depth}/{section}", is_bad) for depth in (16, 2000)
        ] * 30
        labelled_urls += [
            (f"http://tails{'/a' * 16}/{section}{'/x' * n}", is_bad)
            for n in range(1, 31)
        ]
    result_df = classify_urls(make_pages_df(spark, labelled_urls), F.col("bad"))
    assert_rows_equal(
        result_df.select("page_id", F.col("verdict") == "block"),
        list(enumerate(is_bad for _, is_bad in labelled_urls)),
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/a" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/1", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/1?a=/b#c",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("http://É.org?next=http://x.com/de/", "É.org", "", None, "allow"),
        ("http://me@x.com:80/de/\n", "me@x.com:80", "/de/\n", None, "allow"),
        ("://com/de/", "com", "/de/", "com/de/", "block"),
        (f"http://x.net{long_path}", "x.net", long_path, None, "allow"),
    ]
    pages_df = make_pages_df(spark, [(case[0], None) for case in cases]).withColumn(
        "page_id", F.lit(None).cast("long")
    )
    result_df = classify_urls(pages_df.union(pages_df), F.col("bad"), queries.URL_RULES)
    assert_rows_equal(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases] * 2,
    )
    assert classify_urls(make_pages_df(spark, []), F.col("bad")).collect() == []


def test_weak_labels_use_url_keywords_and_visible_text(spark):
    cases = [
        ("http://best-casino.test/", None, True),
        (
            "http://roads.test/",
            "<script>$$$$$$$$$$$$$$$$$$</script><p>Tea &amp; cake</p>",
            False,
        ),
        ("http://roads.test/", "<p>BUY!! NOW!!</p>", True),
        (None, "<br>", None),
    ]
    labelled_df = table(
        spark, [case[:2] for case in cases], "url string, html string"
    ).withColumn("bad", looks_unwanted())
    assert_rows_equal(labelled_df, cases)


def test_classifies_crawl_with_rules_and_learned_templates(spark, large_corpus):
    results_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, large_corpus).collect()
    }
    urls = read_parquet_rows(large_corpus, "pages", "page_id", "url")
    assert len(results_by_id) == len(urls)
    for page_id, url in urls:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert results_by_id[page_id][1:4] == (
            host,
            path,
            rule and rule.host + rule.path,
        )
        assert rule is None or results_by_id[page_id].verdict == rule.verdict
    assert {row.verdict for row in results_by_id.values() if row.rule is None} == {
        "allow",
        "block",
    }
