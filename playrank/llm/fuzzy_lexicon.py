"""Finding the terms of a lexicon that lie within a few edits of a word, for use inside tasks.

The Levenshtein automaton of a word is intersected with the trie of the lexicon (Schulz and Mihov, 2002). A state of the
intersection is a prefix of the word, a node of the trie and the edits between the two. States over the edit limit are
dropped, so most of the trie is never visited, and words that begin alike share their states.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from playrank.functions.vectors import to_numpy
from playrank.llm.arrays import from_binary, lengths_to_offsets, concat_ranges

# A term needs this many characters to match with one edit, and with two.
EDIT_LENGTH_THRESHOLDS = (4, 7)
NUM_CODE_POINTS = 0x110000
TERMS_PER_TRIE = 5_000


class Matches(NamedTuple):
    """Pairs of a word and a term, by their places, with the Levenshtein distance between them."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


def allowed_edits(term: str) -> int:
    """How far a word may be from ``term``. A short term has too many ordinary words nearby to allow much."""
    return sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)


class LexiconTrie:
    """Distinct terms as a trie whose nodes are numbered level by level, so that a node's children are consecutive."""

    def __init__(self, terms: Sequence[str]) -> None:
        budgets = {"": 0}
        for term in sorted(terms, key=len):
            budgets.update(
                (term[:end], allowed_edits(term)) for end in range(len(term) + 1)
            )
        nodes = {
            path: node
            for node, path in enumerate(
                sorted(budgets, key=lambda path: (len(path), path))
            )
        }
        self._letters = np.array([ord(path[-1]) if path else -1 for path in nodes])
        self._budgets = np.array([budgets[path] for path in nodes])
        self._children = np.bincount(
            np.array([nodes[path[:-1]] for path in nodes if path], int),
            minlength=len(nodes),
        )
        self._first_child = 1 + lengths_to_offsets(self._children)
        self._terms, self._accepts = np.full((2, len(nodes)), -1)
        for number, term in enumerate(terms):
            self._terms[nodes[term]], self._accepts[nodes[term]] = (
                number,
                allowed_edits(term),
            )

    def match(self, words: pa.Array) -> Matches:
        """Every pair of a word and a term within the term's ``allowed_edits``. All words advance a letter at a time."""
        letters = np.frombuffer(
            from_binary(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = to_numpy(pc.utf8_length(words))
        starts = lengths_to_offsets(lengths)
        reading = np.arange(len(words))
        prefixes = np.zeros(len(words), np.int64)
        states = self._with_deletions(np.zeros((3, 1), np.int64))
        found = []
        for depth in count():
            sizes = np.bincount(states[0], minlength=prefixes.max(initial=0) + 1)
            firsts = lengths_to_offsets(sizes)
            ended = lengths[reading] == depth
            _, nodes, edits = states[
                :, concat_ranges(firsts[prefixes[ended]], sizes[prefixes[ended]])
            ]
            pairs = np.stack(
                [
                    np.repeat(reading[ended], sizes[prefixes[ended]]),
                    self._terms[nodes],
                    edits,
                ]
            )
            found.append(pairs[:, edits <= self._accepts[nodes]])

            going_on = ~ended & (sizes[prefixes] > 0)
            if not going_on.any():
                return Matches(*np.hstack(found))
            reading = reading[going_on]
            prefixes, longer = pd.factorize(
                prefixes[going_on] * NUM_CODE_POINTS + letters[starts[reading] + depth]
            )
            shorter, last_letters = np.divmod(longer, NUM_CODE_POINTS)
            states = states[:, concat_ranges(firsts[shorter], sizes[shorter])]
            states[0] = np.repeat(np.arange(len(longer)), sizes[shorter])
            states = self._with_deletions(self._read(states, last_letters))

    def _read(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The word's next letter is an insertion, or stands for the letter of a child node, rightly or not."""
        down = self._to_children(states)
        down[2] += self._letters[down[1]] != letters[down[0]]
        return self._within_budget(np.hstack([states + [[0], [0], [1]], down]))

    def _with_deletions(self, states: np.ndarray) -> np.ndarray:
        """Add the states that skip letters of a term. Returns the cheapest per prefix and node, sorted by prefix."""
        layers = [states]
        for _ in EDIT_LENGTH_THRESHOLDS:
            layers.append(
                self._within_budget(
                    self._to_children(self._within_budget(layers[-1] + [[0], [0], [1]]))
                )
            )
        prefixes, nodes, edits = np.hstack(layers)
        steps = len(EDIT_LENGTH_THRESHOLDS) + 1
        places, edits = np.divmod(
            np.sort((prefixes * len(self._letters) + nodes) * steps + edits), steps
        )
        return np.stack([*np.divmod(places, len(self._letters)), edits])[
            :, np.diff(places, prepend=-1) > 0
        ]

    def _to_children(self, states: np.ndarray) -> np.ndarray:
        children = np.repeat(states, self._children[states[1]], axis=1)
        children[1] = concat_ranges(
            self._first_child[states[1]], self._children[states[1]]
        )
        return children

    def _within_budget(self, states: np.ndarray) -> np.ndarray:
        return states[:, states[2] <= self._budgets[states[1]]]


class ShardedTrie:
    """Any number of distinct terms, searched in one trie after another to bound the states that are alive at once."""

    def __init__(self, terms: Sequence[str]) -> None:
        firsts = range(0, max(len(terms), 1), TERMS_PER_TRIE)
        self._tries = {
            first: LexiconTrie(terms[first : first + TERMS_PER_TRIE])
            for first in firsts
        }

    def match(self, words: pa.Array) -> Matches:
        """The pairs that one trie of all terms would find."""
        found = [
            np.stack(trie.match(words)) + [[0], [first], [0]]
            for first, trie in self._tries.items()
        ]
        return Matches(*np.hstack(found))
