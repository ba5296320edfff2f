"""Synthetic texts and tables for the corpus tests."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal
from tillhouse.definitions import sql_definition

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ba", "de", "fi", "go", "hu", "ka", "lé", "mo", "nu", "ri", "so", "tü")
_EDGE_CASE_FRAGMENTS = (
    *(
        "a",
        "Bc",
        "the",
        "É",
        "ß",
        "12",
        "3",
        ".",
        "!!",
        "'s",
        "'",
        "<",
        "|",
        "#",
        "\0",
        "<|endoftext|>",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\v",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ),
    *("日本", "\U0001f9f8", "e\u0301", "\ufeff", "«", "я"),
)
# Column names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block",
    "key",
    "lot",
    "score",
    "spans",
    "n_tokens",
    "held_out",
    "quality",
    "item_id",
    "host",
    "stratum",
)


def prose(chance: random.Random, words: int) -> str:
    return " ".join(
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(words)
    )


def awkward(chance: random.Random, pieces: int) -> str:
    """Generate garbled text from characters that tokenizers handle inconsistently."""
    return "".join(chance.choices(_EDGE_CASE_FRAGMENTS, k=pieces))


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, garbled and very long texts, duplicate rows, and null and duplicate ids."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "One"),
        (5, "one two THREE four"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, prose(rng, 30)),
        (7, prose(rng, 30)),
        (None, prose(rng, 30)),
        (None, None),
        (8, prose(rng, 70_000)),
        (9, "x" * 100_000),
        (-(2**63), "word " * 500),
        *[(100 + i, awkward(rng, 150)) for i in range(20)],
    ]


def table(spark, rows, schema: str):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows, plus a null ``lang`` and ``CONFLICTING_COLUMNS``."""
    extra_columns = {"lang": F.lit(None).cast("string")} | {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS
    }
    return (
        table(spark, rows, "doc_id long, text string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def reference_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def reference_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def assert_matches_definition(spark, query, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        assert_rows_equal(
            query(spark, data_dir),
            conn.execute(sql_definition(query.__name__)).fetchall(),
        )
