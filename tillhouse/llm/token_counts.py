"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document stores a segment tree. A leaf is a short run of pre-token segments, and every node holds the character
and token counts of its subtree. An edit locates the affected leaves by character offset; only those are re-encoded,
and only their ancestors' sums are updated. Both counting and editing work row by row, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BATCH_BYTES, Encoder, read_tokenizer
from tillhouse.llm.frames import limit_arrow_batch_size, with_derived_columns
from tillhouse.llm.words import slice_texts

LEAF_SEGMENTS = 16
MAX_LEAF_SEGMENTS = 4 * LEAF_SEGMENTS
# A leaf boundary depends on the next two characters, so an edit can invalidate a boundary that far before its start.
BOUNDARY_CONTEXT = 2

_CHARACTERS, _TOKENS = 0, 1
_COUNT_SCHEMA = "struct<n_tokens: long, token_tree: binary>"
_EDIT_RESULT_SCHEMA = (
    "struct<text: string, n_reencoded_chars: long, n_tokens: long, token_tree: binary>"
)
_TREE_COLUMNS = ["n_tokens", "token_tree"]
_EDIT_RESULT_COLUMNS = ["text", "n_reencoded_chars", *_TREE_COLUMNS]

Edit = tuple[int, int, str]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, and the ``token_tree`` required by :func:`apply_edits`.

    Null or empty text has 0 tokens. Texts are never truncated, and duplicate rows are counted independently. Existing
    columns with the output names are replaced; all others pass through. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs)
    tokenizer_spec = read_tokenizer(tokenizer_path)

    @F.arrow_udf(_COUNT_SCHEMA)
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_spec)
        for texts in batches:
            yield _count_batch(encoder, texts)

    return with_derived_columns(
        docs,
        count_udf("text"),
        lambda result: {name: result[name] for name in _TREE_COLUMNS},
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens`, updating ``text``, ``n_tokens`` and ``token_tree``.

    ``edits`` is an array of ``(start, end, replacement)`` with code point offsets into the current text, end exclusive.
    The added ``n_reencoded_chars`` column is the number of characters re-encoded. The result can be edited again.

    Edits are applied by position, with ties in input order. Positions are clamped to the text bounds and to the end of
    the previous edit. A null replacement is a deletion; a null array, edit or position is a no-op. Null text is treated
    as empty when edited and otherwise stays null. Rows with a null tree are recounted from scratch.
    """
    limit_arrow_batch_size(counted_docs)
    tokenizer_spec = read_tokenizer(tokenizer_path)

    @F.arrow_udf(_EDIT_RESULT_SCHEMA)
    def edit_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_spec)
        for rows in batches:
            yield _apply_edits_to_batch(encoder, rows)

    # Documents that need no update are passed to the Python worker as nulls.
    needs_update = (F.size(edits) > 0) | F.col("token_tree").isNull()
    result = edit_udf(
        F.when(needs_update, F.struct("text", "token_tree", edits.alias("edits")))
    )
    return with_derived_columns(
        counted_docs,
        result,
        lambda edited: _merge_edit_results(F.struct(*_TREE_COLUMNS), edited),
    )


def count_and_edit(
    docs: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Combine :func:`count_tokens` and :func:`apply_edits`, keeping the initial count as ``n_tokens_before``.

    Chaining the two returns the same rows, including in edge cases, but runs two Python workers per task, each with
    its own tokenizer. This function needs only one.
    """
    limit_arrow_batch_size(docs)
    tokenizer_spec = read_tokenizer(tokenizer_path)

    @F.arrow_udf(f"counted {_COUNT_SCHEMA}, revised {_EDIT_RESULT_SCHEMA}")
    def count_and_edit_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_spec)
        for batch in batches:
            texts, edit_lists = batch.flatten()
            counts = _count_batch(encoder, texts)
            has_no_edits = pc.equal(pc.list_value_length(edit_lists).fill_null(0), 0)
            columns = [texts, counts.field("token_tree"), edit_lists]
            rows = pa.StructArray.from_arrays(
                columns, ["text", "token_tree", "edits"], mask=has_no_edits
            )
            yield pa.StructArray.from_arrays(
                [counts, _apply_edits_to_batch(encoder, rows)], ["counted", "revised"]
            )

    def derive_columns(result: Column) -> dict[str, Column]:
        return {"n_tokens_before": result["counted"]["n_tokens"]} | _merge_edit_results(
            result["counted"], result["revised"]
        )

    return with_derived_columns(
        docs, count_and_edit_udf(F.struct("text", edits.alias("edits"))), derive_columns
    )


class CountTree:
    """A segment tree of (characters, tokens), stored as a complete binary tree in heap order. Leaves may be empty."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        """Build a tree from the given leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            nodes[width // 2 : width] = (
                nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountTree":
        """Deserialise a tree from a ``token_tree`` value."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def leaves(self) -> np.ndarray:
        """The leaf nodes, in text order."""
        return self.nodes[len(self.nodes) // 2 :]

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return int(self.nodes[1, _TOKENS])

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing a character position, clamped to the text bounds."""
        position = max(0, min(position, self.nodes[1, _CHARACTERS] - 1))
        node, start, width = 1, 0, len(self.leaves)
        while node < width:
            node *= 2
            left_chars = int(self.nodes[node, _CHARACTERS])
            if position >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node - width, start, start + int(self.nodes[node, _CHARACTERS])

    def replace(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite leaves starting at index ``first_leaf`` and recompute their ancestors' sums."""
        low = len(self.leaves) + first_leaf
        high = low + len(leaves)
        self.nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.nodes[low:high] = (
                self.nodes[2 * low : 2 * high : 2]
                + self.nodes[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """The leaves from ``first`` to ``last`` inclusive, with their character range and the edits within it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)


def _merge_edit_results(counts: Column, edited: Column) -> dict[str, Column]:
    """Return the edit result columns, falling back to the existing values for unedited documents."""
    unchanged = {"text": F.col("text"), "n_reencoded_chars": F.lit(0)} | {
        name: counts[name] for name in _TREE_COLUMNS
    }
    return {
        name: F.coalesce(edited[name], unchanged[name]) for name in _EDIT_RESULT_COLUMNS
    }


def _count_batch(encoder: Encoder, texts: pa.Array) -> pa.StructArray:
    trees = [
        CountTree.over(_build_leaves(sizes)) for sizes in _segment_sizes(encoder, texts)
    ]
    return pa.StructArray.from_arrays(_tree_columns(trees), _TREE_COLUMNS)


def _apply_edits_to_batch(encoder: Encoder, rows: pa.StructArray) -> pa.StructArray:
    """Apply the edits in a batch of ``(text, token_tree, edits)`` rows. Null rows stay null."""
    results = [
        _edit_and_recount(encoder, **row) for row in rows.drop_null().to_pylist()
    ]
    texts, reencoded_chars, trees = zip(*results) if results else ((), (), ())
    columns = [
        pa.array(texts, pa.string()),
        pa.array(reencoded_chars, pa.int64()),
        *_tree_columns(trees),
    ]
    is_null = rows.is_null().to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays(columns, _EDIT_RESULT_COLUMNS).take(
        pa.array(np.cumsum(~is_null) - 1, mask=is_null)
    )


def _edit_and_recount(
    encoder: Encoder,
    text: str | None,
    token_tree: bytes | None,
    edits: list[dict | None] | None,
) -> tuple[str | None, int, CountTree]:
    old_text = text or ""
    sorted_edits = _validate_and_sort_edits(edits or [], len(old_text))
    new_text = (
        _splice_edits(old_text, 0, len(old_text), sorted_edits)
        if sorted_edits
        else text
    )
    if token_tree is None:
        (sizes,) = _segment_sizes(encoder, pa.array([new_text], pa.string()))
        return new_text, len(new_text or ""), CountTree.over(_build_leaves(sizes))

    tree = CountTree.from_bytes(token_tree)
    regions = _find_edit_regions(tree, sorted_edits)
    region_texts = [
        _splice_edits(old_text, region.start, region.end, region.edits)
        for region in regions
    ]
    encoded_regions = list(
        zip(regions, _segment_sizes(encoder, pa.array(region_texts, pa.string())))
    )
    # Process right to left, because adding leaves for a long insertion shifts the indices of later leaves.
    for region, sizes in reversed(encoded_regions):
        n_leaves = region.last + 1 - region.first
        if len(sizes) <= n_leaves * MAX_LEAF_SEGMENTS:
            tree.replace(region.first, _build_leaves(sizes, n_leaves))
        else:
            before = tree.leaves[: region.first]
            after = tree.leaves[region.last + 1 :]
            tree = CountTree.over(
                np.concatenate(
                    [before, _build_leaves(sizes), after[after[:, _CHARACTERS] > 0]]
                )
            )
    return new_text, sum(map(len, region_texts)), tree


def _validate_and_sort_edits(edits: list[dict | None], text_length: int) -> list[Edit]:
    valid_edits = [
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    sorted_edits, last_end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], last_end), text_length)
        last_end = min(max(edit["end"], start), text_length)
        sorted_edits.append((start, last_end, edit["replacement"] or ""))
    return sorted_edits


def _find_edit_regions(tree: CountTree, edits: list[Edit]) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        first_leaf, start, _ = tree.leaf_at(edit[0] - BOUNDARY_CONTEXT)
        last_leaf, _, end = tree.leaf_at(edit[1] - 1)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_EditRegion(first_leaf, last_leaf, start, end))
        regions[-1].last, regions[-1].end = last_leaf, end
        regions[-1].edits.append(edit)
    return regions


def _splice_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    pieces = []
    for edit_start, edit_end, replacement in edits:
        pieces += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*pieces, text[start:end]])


def _segment_sizes(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of per-segment (characters, tokens) counts for each text."""
    for batch in slice_texts(texts, BATCH_BYTES):
        segments = encoder.segments(batch)
        sizes, offsets = segments.sizes(), segments.codes.offsets
        yield from (sizes[start:end] for start, end in zip(offsets, offsets[1:]))


def _build_leaves(sizes: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Distribute segments evenly across ``n_leaves`` leaves, by default with at most ``LEAF_SEGMENTS`` per leaf."""
    n_leaves = n_leaves or len(sizes) // LEAF_SEGMENTS + 1
    prefix_sums = np.zeros((len(sizes) + 1, 2), np.int32)
    np.cumsum(sizes, axis=0, out=prefix_sums[1:])
    bounds = prefix_sums[np.arange(n_leaves + 1) * len(sizes) // n_leaves]
    return bounds[1:] - bounds[:-1]


def _tree_columns(trees: list[CountTree]) -> list[pa.Array]:
    return [
        pa.array([tree.n_tokens for tree in trees], pa.int64()),
        pa.array([tree.nodes.tobytes() for tree in trees], pa.binary()),
    ]
