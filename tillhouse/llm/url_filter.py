"""URL classification using explicit rules, with a fallback to path templates learned per host."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.host_trees import LEAVES_PER_TASK, learn_host_templates
from tillhouse.llm.path_tree import WILDCARD_SEGMENT, END_OF_PATH
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reuse import stored

# URL keywords that indicate gambling, pharmaceutical spam, pornography or advertising.
UNWANTED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "escort",
    "ads",
    "adserver",
    "spam",
)
MAX_SYMBOL_RATIO = 0.08

_TAIL_WILDCARD = "**"


@dataclass(frozen=True)
class UrlRule:
    """A rule to ``allow`` or ``block`` paths that start with ``path``, on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    unwanted: Column,
    rules: Sequence[UrlRule] = (),
    min_purity: float = 0.8,
    min_pages: int = 5,
    leaves_per_task: int = LEAVES_PER_TASK,
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages`` (``page_id``, ``url``).

    The longest matching ``rule`` takes precedence, with ties resolved in list order. A URL with no matching rule is
    blocked if its ``template`` has a smoothed ``bad_share`` of at least ``min_purity`` over its ``n_labelled`` pages.
    A page's label is its rule's verdict, falling back to ``unwanted``, a boolean column such as :func:`looks_unwanted`
    in which null means unknown.

    Templates are learned per ``host``. Numbers and hex IDs in a ``path`` become placeholders. Segments with fewer than
    ``min_pages`` pages become wildcards. If a path is still rare, the tail after its longest prefix with that many
    pages also becomes a wildcard. Other branches are merged only if their labels are similar, regardless of host size
    or path depth. Trees with more than ``leaves_per_task`` leaves are split across tasks without affecting the result.

    URLs that are null or lack ``://`` get an empty host and path and are classified as one group. Long URLs are not
    truncated. Each duplicate row is counted and gets a verdict. Other columns are ignored. Empty input produces empty
    output.
    """
    url = text_or_empty("url")
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        unwanted.cast("boolean").alias("unwanted"),
    )
    urls = stored(
        parsed.withColumns(
            {"fit": _match_longest_rule(rules), "shape": _path_template(F.col("path"))}
        )
    )

    is_bad = F.coalesce(F.col("fit.verdict") == "block", "unwanted")
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count_if(is_bad).alias("bad"),
        F.count_if(~is_bad).alias("good"),
    )
    shapes = stored(_generalise_templates(shapes, min_pages))
    leaves = shapes.groupBy("host", "general").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    templates = learn_host_templates(leaves, leaves_per_task)
    templates_by_shape = join_lookup(
        shapes.select("host", "shape", "general"), templates, ["host", "general"]
    )

    learned_verdict = F.when(F.col("bad_share") >= min_purity, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", learned_verdict).alias("verdict")
    scored_urls = join_lookup(urls, templates_by_shape, ["host", "shape"])
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict,
        "template",
        "n_labelled",
        "bad_share",
    )


def looks_unwanted(
    url_col: str = "url",
    html_col: str = "html",
    keywords: Sequence[str] = UNWANTED_WORDS,
) -> Column:
    """Return a weak label that is true if the URL contains a keyword or the visible text has a high symbol ratio.

    The label is null if no keyword matches and there is no visible text.
    """
    keyword_pattern = "|".join(rf"\Q{word}\E" for word in keywords)
    has_keyword = F.col(url_col).rlike(rf"(?i)(?<![a-z])(?:{keyword_pattern})(?![a-z])")
    visible_text = F.regexp_replace(
        html_col, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)|&#?\w{1,8};", ""
    )
    symbol_ratio = F.try_divide(
        F.regexp_count(visible_text, F.lit("[#*$%&|!]")), F.length(visible_text)
    )
    return F.when(has_keyword, True).otherwise(symbol_ratio > MAX_SYMBOL_RATIO)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block")
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _path_template(path: Column) -> Column:
    """Split a path into segments, replacing hex IDs and numbers with placeholders."""
    without_ids = F.regexp_replace(
        path, r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![a-z])", "{id}"
    )
    return F.array_remove(
        F.split(F.regexp_replace(without_ids, "[0-9]+", "{n}"), "/"), ""
    )


def _generalise_templates(shapes: DataFrame, min_pages: int) -> DataFrame:
    """Add ``general``: the shape with wildcards replacing rare segments, and the tail too if the path is still rare."""

    def with_support(df: DataFrame, keys: list[str]) -> DataFrame:
        df = stored(df)
        return join_lookup(
            df, df.groupBy(*keys).agg(F.sum("pages").alias("support")), keys
        )

    # Key segment rows by a digest of the shape. Carrying the full shape would make data size quadratic in path depth.
    shapes = stored(
        shapes.withColumn(
            "digest", F.unhex(F.sha2(F.concat_ws("/", "host", "shape"), 256))
        )
    )
    terminated_shape = F.array_append("shape", END_OF_PATH)
    segments = shapes.select(
        "host",
        "digest",
        "pages",
        F.posexplode(terminated_shape).alias("depth", "segment"),
    )

    is_frequent = F.col("support") >= min_pages
    is_end = F.col("segment") == END_OF_PATH
    masked = with_support(segments, ["host", "depth", "segment"])
    masked = masked.withColumn(
        "segment",
        F.when(is_frequent | is_end, F.col("segment")).otherwise(WILDCARD_SEGMENT),
    )
    prefix_window = (
        Window.partitionBy("digest")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefixes = masked.drop("support").withColumn(
        "prefix", F.bit_xor(F.xxhash64("depth", "segment")).over(prefix_window)
    )

    head_segment = F.when(
        ~is_end & (is_frequent | (F.col("depth") == 0)), F.struct("depth", "segment")
    )
    head = F.sort_array(F.collect_list(head_segment))["segment"]
    is_full_path = F.bool_or(is_end & (is_frequent | (F.col("depth") <= 1)))
    generalised = (
        F.when(is_full_path, head)
        .otherwise(F.array_append(head, _TAIL_WILDCARD))
        .alias("general")
    )
    paths = (
        with_support(prefixes, ["host", "depth", "prefix"])
        .groupBy("digest")
        .agg(generalised)
    )
    return shapes.join(paths, "digest").select(
        "host", "shape", "general", "bad", "good"
    )
