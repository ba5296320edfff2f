"""Build and traverse the part of an n-gram backoff automaton that is reachable from one block of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import Ragged, sizes_to_offsets, splitmix64
from tillhouse.llm.words import Texts, extend, slice_texts, split_words

END_TOKEN = np.uint64(0x2545F4914F6CDD1D)
ROOT = 0
LANE_TOKENS = 128


def tokenize(texts: Texts) -> Ragged:
    """Return the hashes of each text's words, with ASCII letters lowercased, followed by ``END_TOKEN``."""
    batches = [
        split_words(batch, fold_case=True).hashes for batch in slice_texts(texts)
    ]
    tokens = np.concatenate(
        [np.insert(words.values, words.offsets[1:], END_TOKEN) for words in batches]
    )
    return Ragged(
        tokens, sizes_to_offsets(np.concatenate([words.sizes + 1 for words in batches]))
    )


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram keys, which have their lowest bit set."""
    return keys & np.uint64(1) == 1


class NGrams:
    """A trie of the distinct n-grams in a block of texts. Node 0 is the empty history.

    Each node has a ``key`` (stable across blocks), a ``history`` (the node without the last token), a ``suffix``
    (the node without the first token) and a last ``word``. ``levels[n - 1]`` is the slice of nodes with n tokens.
    ``ending[n - 1]`` maps each token position to the n-gram ending there, or to ``ROOT`` if it is too close to the
    start of a text. ``END_TOKEN`` also serves as the history of a text's first token.
    """

    def __init__(self, tokens: Ragged, order: int):
        codes, hashes = pd.factorize(tokens.values)
        self.words = codes + 1
        self.n_words = len(hashes) + 1
        self.end = self.words[-1]
        self.key = np.append(np.uint64(0), hashes | np.uint64(1))
        self.word = np.arange(self.n_words)
        self.history = self.suffix = np.full(self.n_words, ROOT)
        self.levels, self.ending = [slice(1, self.n_words)], [self.words]
        for length in range(2, order + 1):
            histories = np.roll(self.ending[-1], 1)
            histories[tokens.offsets[:-1]] = self.end if length == 2 else ROOT
            self._add_level(histories)

    def counts(self, token_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each node's n-gram that end at a token selected by ``token_mask``."""
        return sum(
            np.bincount(nodes[token_mask], minlength=len(self.key))
            for nodes in self.ending
        )

    def by_key(self) -> np.ndarray:
        """Return all non-root nodes in ascending key order."""
        return np.argsort(self.key[1:]) + 1

    def _add_level(self, histories: np.ndarray) -> None:
        positions = np.flatnonzero(histories != ROOT)
        codes, pairs = pd.factorize(
            histories[positions] * self.n_words + self.words[positions]
        )
        history, word = np.divmod(pairs, self.n_words)
        suffix = np.empty(len(pairs), np.int64)
        ending = np.full(len(histories), ROOT)
        suffix[codes] = self.ending[-1][positions]
        ending[positions] = codes + len(self.key)
        self.levels.append(slice(len(self.key), len(self.key) + len(pairs)))
        self.ending.append(ending)
        self.key = np.append(
            self.key,
            splitmix64(extend(self.key[history], self.key[word])) & ~np.uint64(1),
        )
        self.word = np.append(self.word, word)
        self.history = np.append(self.history, history)
        self.suffix = np.append(self.suffix, suffix)


@dataclass(frozen=True)
class Smoothing:
    """Interpolated n-gram smoothing, with add-one smoothed unigrams as the base case.

    ``P(w | h) = (c(hw) + m P(w | h without its first token)) / (c(h) + m)``

    The prior mass ``m = strength * (c(h) + 1) ** growth`` grows like the number of distinct successors of a history
    under Heaps' law. This approximates Witten-Bell smoothing without collecting all successors of a frequent word
    in one partition.
    """

    strength: float = 30.0
    growth: float = 0.65

    def mass(self, counts: np.ndarray) -> np.ndarray:
        """Return the prior mass for each history count."""
        return self.strength * (counts + 1.0) ** self.growth


class BackoffAutomaton:
    """A weighted automaton with histories as states and training n-grams as arcs. Other words take the failure arc."""

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        unigram_mass: int,
        smoothing: Smoothing,
    ):
        self.order = len(ngrams.levels)
        self.n_words = ngrams.n_words
        n_states = ngrams.levels[-1].start
        mass = smoothing.mass(counts[:n_states])
        probs = (counts + 1) / unigram_mass
        for level in ngrams.levels[1:]:
            history = ngrams.history[level]
            backoff_probs = probs[ngrams.suffix[level]]
            probs[level] = (counts[level] + mass[history] * backoff_probs) / (
                counts[history] + mass[history]
            )

        self.start = ngrams.end if self.order > 1 else ROOT
        self.failure_target = ngrams.suffix[:n_states]
        self.failure_weight = np.log10(mass / (counts[:n_states] + mass))
        # The root has an arc for every word, including out-of-vocabulary ones, so backoff always terminates.
        arcs = np.flatnonzero((counts > 0) | (ngrams.history == ROOT))
        self.arcs = pd.Index(ngrams.history[arcs] * self.n_words + ngrams.word[arcs])
        self.arc_weight = np.log10(probs[arcs])
        self.arc_target = np.where(arcs < n_states, arcs, ngrams.suffix[arcs])
        self.arc_target[ngrams.word[arcs] == ngrams.end] = self.start

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and the words' log10 probabilities."""
        arc = self.arcs.get_indexer(states * self.n_words + words)
        targets = self.arc_target[arc]
        weights = self.arc_weight[arc]
        unmatched = np.flatnonzero(arc < 0)
        if len(unmatched):
            targets[unmatched], backoff_log_probs = self.step(
                self.failure_target[states[unmatched]], words[unmatched]
            )
            weights[unmatched] = (
                self.failure_weight[states[unmatched]] + backoff_log_probs
            )
        return targets, weights

    def walk(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its preceding context.

        Tokens are split into lanes that advance in lockstep, so one long text is no slower than many short ones. A
        state depends on ``order - 1`` tokens, so each lane first reads that many preceding tokens to initialise it.
        """
        lane_starts = np.arange(0, len(words), LANE_TOKENS)
        states = np.full(len(lane_starts), self.start)
        weights = np.empty((len(lane_starts), LANE_TOKENS))
        for offset in range(1 - self.order, LANE_TOKENS):
            states, weights[:, max(offset, 0)] = self.step(
                states, words.take(lane_starts + offset, mode="wrap")
            )
        return weights.ravel()[: len(words)]
