"""Match text passages to license templates using sparse TF-IDF cosine similarity."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, run_starts
from tillhouse.llm.license_templates import RIGHTS_RESERVED
from tillhouse.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedTexts,
    ascii_char_mask,
    split_words,
)

# Characters that start a comment line, after at most one leading space.
COMMENT_MARKS = "#/*;%-"


class LicenseMatcher:
    """Find the license template most similar to any passage of a text.

    Each line, paragraph and comment block is a passage, as is the whole text. Terms are weighted by log-scaled term
    frequency times IDF across licenses. Out-of-vocabulary terms get the highest IDF, which rejects passages that
    contain a lot of unrelated text or name an unknown license in standard boilerplate.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self.min_similarity = min_similarity
        self.licenses = pa.array([name for name, _ in templates], pa.string())
        self.grants = np.array([name != RIGHTS_RESERVED for name, _ in templates])
        words = _split_terms(
            pa.array([text for _, text in templates], pa.string())
        ).hashes
        codes, terms = pd.factorize(words.values)
        self.terms = pd.Index(terms)
        counts = np.zeros((len(terms), len(templates)))
        np.add.at(counts, (codes, words.owners()), 1)

        names = self.licenses.dictionary_encode()
        doc_freq = (
            counts @ np.eye(len(names.dictionary))[names.indices.to_numpy()] > 0
        ).sum(axis=1)
        # The last IDF entry is for out-of-vocabulary terms, which map to index -1.
        self.rarity = 1 + np.log(
            (1 + len(names.dictionary)) / (1 + np.append(doc_freq, 0))
        )
        weights = np.log1p(counts) * self.rarity[:-1, None]
        self.templates = weights / np.linalg.norm(weights, axis=0)
        self.lengths = words.sizes

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return ``license`` and ``similarity`` per text, or nulls. Ties prefer the longer, then earlier, template."""
        words = _split_terms(texts)
        starts, ends = _find_passage_bounds(words)
        passage_ids, template_ids, similarity = self._closest(
            words.hashes.values, starts, ends
        )
        text_ids = (
            np.searchsorted(words.hashes.offsets, starts[passage_ids], side="right") - 1
        )
        ranked = np.lexsort(
            (
                template_ids,
                -self.lengths[template_ids],
                -similarity,
                ~self.grants[template_ids],
                text_ids,
            )
        )
        top_matches = ranked[run_starts(text_ids[ranked])]
        match_by_text = np.full(len(texts), -1)
        match_by_text[text_ids[top_matches]] = top_matches
        match_indices = pa.array(match_by_text, mask=match_by_text < 0)
        columns = [
            self.licenses.take(template_ids).take(match_indices),
            pa.array(similarity).take(match_indices),
        ]
        return pa.StructArray.from_arrays(columns, ["license", "similarity"])

    def _closest(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index, best template and similarity of each passage that meets ``min_similarity``."""
        codes, unique_words = pd.factorize(words)
        passages = Ragged(
            codes[concat_ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
        )
        entries, counts = np.unique(
            (passages.owners() << 32) + passages.values, return_counts=True
        )
        terms = self.terms.get_indexer(unique_words)[entries & 0xFFFFFFFF]
        vectors = Ragged(
            terms, np.searchsorted(entries, np.arange(len(passages) + 1) << 32)
        )
        weights = np.log1p(counts) * self.rarity[terms]
        norms = np.sqrt(vectors.totals(weights**2))

        # Prune by upper bound: cosine similarity cannot exceed a passage's in-vocabulary norm divided by its full norm.
        candidates = np.flatnonzero(
            np.sqrt(vectors.totals(weights**2 * (terms >= 0)))
            >= self.min_similarity * norms
        )
        cosines = np.zeros((len(candidates), len(self.licenses)))
        for row, passage_id in enumerate(candidates):
            known_entries = vectors.offsets[passage_id] + np.flatnonzero(
                vectors[passage_id] >= 0
            )
            cosines[row] = np.round(
                weights[known_entries]
                @ self.templates[terms[known_entries]]
                / norms[passage_id],
                9,
            )
        is_match = cosines.max(axis=1) >= self.min_similarity
        return (
            candidates[is_match],
            cosines.argmax(axis=1)[is_match],
            cosines.max(axis=1)[is_match],
        )


def _split_terms(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, WHITESPACE_AND_PUNCTUATION, fold_case=True)


def _find_passage_bounds(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word offsets of each distinct non-empty passage."""
    data = words.utf8.values
    text_starts = words.utf8.offsets
    line_starts = np.union1d(text_starts, np.flatnonzero(data == ord("\n")) + 1)
    line_bounds = np.searchsorted(words.starts, line_starts)
    padded = np.append(data, np.zeros(2, np.uint8))
    is_comment = ascii_char_mask(
        padded[line_starts + (padded[line_starts] == ord(" "))], COMMENT_MARKS
    )
    is_blank = np.diff(line_bounds, append=line_bounds[-1]) == 0
    is_text_start = np.isin(line_starts, text_starts)

    is_block_start = run_starts(is_comment)
    splits = [
        line_bounds[is_text_start | breaks]
        for breaks in (True, is_blank, is_block_start, is_blank | is_block_start, False)
    ]
    spans = np.unique(
        np.concatenate([(offsets[:-1] << 32) + offsets[1:] for offsets in splits])
    )
    starts, ends = spans >> 32, spans & 0xFFFFFFFF
    return starts[starts < ends], ends[starts < ends]
