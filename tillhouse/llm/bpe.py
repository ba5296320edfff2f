"""Batched byte-level BPE that encodes each distinct segment only once per batch.

The pre-tokenizer always starts a new pre-token at whitespace followed by a non-whitespace character, and merges never
cross pre-token boundaries. Splitting there yields *segments*, usually one word each, that can be encoded independently.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Ragged, sizes_to_offsets
from tillhouse.llm.words import WHITESPACE, Texts, ascii_char_mask

BATCH_BYTES = 4 * 2**20
DEFAULT_FILE = "byte_bpe_50k.json"

# Regex that the byte-level pre-tokenizer uses to split text.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_THREE_BYTE_LEAD = 0xE0
_LONGEST_PLAIN_SEGMENT = 100


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a ``tokenizers`` byte-level BPE, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    It is read where the job is submitted and travels with the tasks. Other kinds of tokenizer are refused, since
    their segments may not encode independently.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    if config["normalizer"] or model["type"] != "BPE" or not is_byte_level:
        raise ValueError(
            "The tokenizer must be a byte-level BPE without a normalizer or a prefix space"
        )
    added_tokens = config["added_tokens"]
    if any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(WHITESPACE)
        for token in added_tokens
    ):
        raise ValueError(
            "The tokenizer's special tokens must not hold or strip whitespace"
        )
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError("The tokenizer's ids must follow the order of its merges")
    return tokenizer_json


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded text segments.

    ``codes`` has one row per text. Its values index the distinct segments' ``utf8`` bytes and token ``ids``.
    """

    codes: Ragged
    utf8: Ragged
    ids: Ragged

    def sizes(self) -> np.ndarray:
        """Return the character and token counts of each segment as two columns."""
        char_counts = self.utf8.totals(self.utf8.values & 0xC0 != 0x80)
        return np.column_stack([char_counts, self.ids.sizes]).astype(np.int32)[
            self.codes.values
        ]


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``. Null texts produce no tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        self._special_leads = list({token.encode()[0] for token in special_tokens})
        self._visible = np.ones(256, bool)
        self._visible[
            [*WHITESPACE.encode(), *_MULTIBYTE_SPACE_LEAD_BYTES, *self._special_leads]
        ] = False
        byte_decoder = _byte_alphabet()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in self._tokenizer.get_vocab().items()
            if token not in special_tokens
        }
        self._quick = tiktoken.Encoding(
            "segments",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: Texts) -> Ragged:
        """Encode each text as a row of uint32 token ids."""
        segments = self.segments(texts)
        ids = segments.ids.take(segments.codes.values)
        return Ragged(ids.values, ids.offsets[segments.codes.offsets])

    def segments(self, texts: Texts) -> Segments:
        """Split the texts into segments and encode each distinct segment."""
        utf8 = Ragged.from_binary(texts)
        boundaries = self._openings(utf8)
        boundaries[utf8.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        dict_array = Ragged(utf8.values, boundaries).to_binary().dictionary_encode()
        distinct = Ragged.from_binary(dict_array.dictionary)
        codes = Ragged(
            dict_array.indices.to_numpy(), np.searchsorted(boundaries, utf8.offsets)
        )
        return Segments(codes, distinct, self._encode_segments(distinct))

    def _openings(self, utf8: Ragged) -> np.ndarray:
        """Return a mask of safe split points.

        These are whitespace bytes followed, in the same row, by a byte that cannot start whitespace or a special token.
        """
        mask = np.zeros(len(utf8.values) + 1, bool)
        space_indices = np.flatnonzero(ascii_char_mask(utf8.values[:-1], WHITESPACE))
        mask[space_indices] = self._visible[utf8.values[space_indices + 1]]
        mask[utf8.offsets - 1] = False
        return mask

    def _encode_segments(self, segments: Ragged) -> Ragged:
        """Encode segments, batching plain words into one ``tiktoken`` call, which is several times faster.

        Fall back to ``tokenizers`` wherever the libraries might disagree: special tokens, very long words and
        characters above U+07FF, whose category can depend on the Unicode version.
        """
        needs_fallback = (segments.values >= _THREE_BYTE_LEAD) | np.isin(
            segments.values, self._special_leads
        )
        is_plain = self._openings(segments)[segments.offsets[:-1]]
        is_plain &= (segments.totals(needs_fallback) == 0) & (
            segments.sizes <= _LONGEST_PLAIN_SEGMENT
        )
        plain_rows = np.flatnonzero(is_plain)
        fallback_rows = np.flatnonzero(~is_plain)

        plain_segments = segments.take(plain_rows)
        plain_ids = self._quick.encode_to_numpy(
            plain_segments.values.tobytes().decode(), disallowed_special=()
        )
        plain_sizes = np.diff(
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[plain_ids]), plain_segments.offsets
            )
        )

        fallback_texts = (
            segments.take(fallback_rows).to_binary().cast(pa.string()).to_pylist()
        )
        fallback_ids = [
            row.ids
            for row in self._tokenizer.encode_batch_fast(
                fallback_texts, add_special_tokens=False
            )
        ]
        combined = Ragged(
            np.concatenate(
                [
                    plain_ids,
                    np.array(
                        [token for row in fallback_ids for token in row], np.uint32
                    ),
                ]
            ),
            sizes_to_offsets(
                np.concatenate(
                    [
                        plain_sizes,
                        np.array([len(row) for row in fallback_ids], np.int64),
                    ]
                )
            ),
        )
        return combined.take(
            np.argsort(np.concatenate([plain_rows, fallback_rows]), kind="stable")
        )


def _byte_alphabet() -> dict[int, int]:
    """Build a translation table from vocabulary code points to byte values.

    Byte-level vocabularies represent printable Latin-1 bytes as themselves and map the rest to U+0100 and above.
    """
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 256))
