"""Detect each file's license from its own text, falling back to the nearest license file up the directory tree."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import limit_arrow_batch_size
from tillhouse.llm.license_matcher import LicenseMatcher
from tillhouse.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tillhouse.llm.words import slice_texts
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reuse import stored

LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][a-z0-9.-]+|\.lesser)?(?:\.(?:txt|md|rst))?\z"
UNRECOGNISED = "NOASSERTION"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect the ``license`` of each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    Also returns its ``origin`` (``header``, ``license_file`` or ``inherited``), the ``license_path`` that declares it,
    and the cosine ``similarity`` to the best match in ``templates``, a sequence of (license, text) pairs. All are null
    if no license applies. Notices are detected anywhere in texts of any length. A license file that matches no template
    gives ``NOASSERTION`` and still overrides parent directories. If a directory has several license files, the most
    similar is used, with ties broken by path. A file with only an "all rights reserved" notice does not inherit.

    Null or empty texts declare no license. Files with a null repo or path neither inherit nor propagate a license.
    Duplicate rows each get a result. Extra columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size(files)
    matcher = LicenseMatcher(templates, min_similarity)

    @F.arrow_udf("license string, similarity double")
    def detect_license(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([matcher.match(chunk) for chunk in slice_texts(texts)])

    segments = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    folder = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))).alias(
        "folder"
    )
    scanned = stored(
        files.select(
            "doc_id", "repo", "path", folder, detect_license("text").alias("stated")
        )
    )

    is_license_file = F.col("path").rlike(LICENSE_FILE_PATTERN)
    declared_license = F.when(
        is_license_file | F.col("stated.license").isNotNull(),
        F.struct(
            F.coalesce("stated.license", F.lit(UNRECOGNISED)).alias("license"),
            F.when(is_license_file, "license_file").otherwise("header").alias("origin"),
            F.col("path").alias("license_path"),
            "stated.similarity",
        ),
    )
    scanned = scanned.withColumn("own", declared_license)
    sort_key = F.struct(
        F.col("own.license") == RIGHTS_RESERVED,
        -F.zeroifnull("own.similarity"),
        "path",
        "own.license",
    )
    folder_licenses = (
        scanned.where(is_license_file)
        .groupBy("repo", "folder")
        .agg(F.min_by("own", sort_key).alias("above"))
    )

    nearest = _find_nearest_licensed_ancestor(
        scanned.select("repo", "folder").distinct(), folder_licenses
    )
    inherited = F.col("above").withField("origin", F.lit("inherited"))
    resolved = join_lookup(scanned, nearest, ["repo", "folder"], "left").withColumn(
        "own", F.coalesce("own", inherited)
    )
    return resolved.select("doc_id", "repo", "path", "own.*")


def _find_nearest_licensed_ancestor(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Join each folder and its ancestors to ``folder_licenses`` and keep the deepest match."""
    ancestors = folders.select(
        "repo",
        F.col("folder").alias("heir"),
        F.explode(F.sequence(F.lit(0), F.size("folder"))).alias("depth"),
    )
    ancestors = ancestors.withColumn("folder", F.slice("heir", 1, F.col("depth")))
    matches = join_lookup(ancestors, folder_licenses, ["repo", "folder"])
    return matches.groupBy("repo", F.col("heir").alias("folder")).agg(
        F.max_by("above", "depth").alias("above")
    )
