"""64-bit word and shingle hashes for batches of texts, computed on raw bytes without creating Python strings."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)

Texts = pa.Array | pa.ChunkedArray

WHITESPACE = " \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation
SLICE_BYTES = 2**18

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """One row of word ``hashes`` per text. Word ``i`` is ``utf8.values[starts[i]:ends[i]]``."""

    hashes: Ragged
    utf8: Ragged
    starts: np.ndarray
    ends: np.ndarray


def slice_texts(texts: Texts, target_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Yield one or more slices of about ``target_bytes`` to keep intermediate arrays small. Texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // target_bytes)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def ascii_char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    lookup = np.zeros(256, bool)
    lookup[list(characters.encode())] = True
    return np.frombuffer(data.tobytes().translate(lookup.tobytes()), bool)


def split_words(
    texts: Texts, separators: str = WHITESPACE, fold_case: bool = False
) -> TokenizedTexts:
    """Split texts on runs of ASCII ``separators`` and hash each word. ``fold_case`` lowercases A to Z only."""
    utf8 = Ragged.from_binary(texts)
    in_word = ~ascii_char_mask(utf8.values, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[utf8.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    data = utf8.values.tobytes()
    hashes = _hash_spans(data.lower() if fold_case else data, starts, ends - starts)
    return TokenizedTexts(
        Ragged(hashes, np.searchsorted(starts, utf8.offsets)), utf8, starts, ends
    )


def extend(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each word sequence's polynomial hash by one word."""
    return sequence_hashes * _HASH_MULTIPLIER + word_hashes


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of ``width`` words, in text order. Shorter texts yield one shingle, or none if without words."""
    lengths, starts = words.sizes, words.offsets[:-1]
    padded = np.append(words.values, np.zeros(width, np.uint64))
    short_rows = np.flatnonzero((lengths > 0) & (lengths < width))
    window_hashes = words.values.copy()
    short_hashes = padded[starts[short_rows]]
    for step in range(1, width):
        window_hashes = extend(window_hashes, padded[step : step + len(window_hashes)])
        short_hashes = extend(
            short_hashes,
            padded[starts[short_rows] + step] * (step < lengths[short_rows]),
        )
    window_hashes[starts[short_rows]] = short_hashes
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return Ragged(
        window_hashes[concat_ranges(starts, counts)], sizes_to_offsets(counts)
    )


def shingle_sets(texts: Texts, width: int, separators: str = WHITESPACE) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order, lowercasing A to Z before hashing."""
    values, sizes = [], []
    for batch in slice_texts(texts):
        rows = shingles(split_words(batch, separators, fold_case=True).hashes, width)
        for row in range(len(rows)):
            rows[row].sort()
        is_first_occurrence = run_starts(rows.values)
        is_first_occurrence[rows.offsets[:-1][rows.sizes > 0]] = True
        rows = rows.where(is_first_occurrence)
        values.append(rows.values)
        sizes.append(rows.sizes)
    return Ragged(np.concatenate(values), sizes_to_offsets(np.concatenate(sizes)))


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by mixing its 8-byte chunks with their offsets and summing the results."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, splitmix64(chunks ^ splitmix64(offsets)))
    return splitmix64(hashes)
