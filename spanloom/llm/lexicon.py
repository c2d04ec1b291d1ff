"""Fuzzy matching of words against lexicon terms within a maximum edit distance."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanloom.llm.batches import lengths_to_offsets, concat_ranges, runs

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"
WORD_SEPARATOR = ord(" ")

_DEAD, _START, _UNEXPLORED = 0, 1, -1


@cache
def folding_table() -> np.ndarray:
    """Map letters, marks and numbers to lowercase, and all other code points to WORD_SEPARATOR."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else WORD_SEPARATOR
        for c in characters
    )
    return np.fromiter(folded, "<u4")


class WordBatch:
    """A batch of tokenized texts, with words stored as spans of the `folded` code point array."""

    def __init__(self, texts: pa.Array, fold_table: np.ndarray):
        self.points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.folded = fold_table.take(self.points)
        self.text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self.starts, self.ends, self.texts = runs(
            self.folded != WORD_SEPARATOR, self.text_offsets
        )

    def spelled(self) -> pa.Array:
        delimited = np.insert(self.folded, self.text_offsets, WORD_SEPARATOR)
        return pa.array(delimited.tobytes().decode("utf-32-le").split(), pa.string())


class FuzzyMatcher:
    """Matches words by intersecting a trie of terms with each term's Levenshtein automaton.

    A state is the set of trie nodes reachable from the characters consumed so far, each with its
    minimum edit distance. States are built lazily and cached in a transition table, which advances
    all words in a batch together. Most words reach the dead state within three characters.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        alphabet = sorted(
            {ord(c) for term in terms for c in term.removesuffix(STEM_WILDCARD)}
        )
        self._symbol_of = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._tolerances = list(max_edits)
        self._children: list[dict[int, int]] = [{}]
        self._reach = [max(max_edits, default=0)]
        self._ending: list[list[tuple[int, bool]]] = [[]]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)

        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._accepted: list[list[tuple[int, int]]] = []
        self._table = np.full((64, len(alphabet) + 1), _UNEXPLORED, np.int32)
        self._state({}, {})
        self._state({0: 0}, {})

    def match(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of every match, in word order."""
        symbols = self._symbol_of.take(words.folded, mode="clip")
        final_states = np.full(len(words.starts), _DEAD, np.int32)
        active = np.arange(len(final_states))
        positions = words.starts
        ends = words.ends
        states = np.full(len(final_states), _START, np.int32)
        while len(active):
            states = self._step(states, symbols[positions])
            final_states[active] = states
            is_sink = np.array([not nodes for nodes, _ in self._states])
            remaining = np.flatnonzero((positions + 1 < ends) & ~is_sink[states])
            active = active[remaining]
            positions = positions[remaining] + 1
            ends = ends[remaining]
            states = states[remaining]

        counts = np.array([len(accepted) for accepted in self._accepted])
        outputs = np.array(
            [pair for accepted in self._accepted for pair in accepted], np.int32
        )
        matched = np.flatnonzero(counts[final_states])
        indices = concat_ranges(
            lengths_to_offsets(counts)[final_states[matched]],
            counts[final_states[matched]],
        )
        term_ids, edits = outputs.reshape(-1, 2)[indices].T
        return np.repeat(matched, counts[final_states[matched]]), term_ids, edits

    def _insert(self, term_id: int, term: str) -> None:
        node = 0
        for char in term.removesuffix(STEM_WILDCARD):
            symbol = int(self._symbol_of[ord(char)])
            node = self._children[node].setdefault(symbol, len(self._reach))
            if node == len(self._reach):
                self._children.append({})
                self._ending.append([])
                self._reach.append(0)
            self._reach[node] = max(self._reach[node], self._tolerances[term_id])
        self._ending[node].append((term_id, term.endswith(STEM_WILDCARD)))

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_symbols = self._table.shape[1]
        flat_indices = states * n_symbols + symbols
        next_states = self._table.take(flat_indices)
        cache_misses = np.flatnonzero(next_states == _UNEXPLORED)
        for flat_index in np.unique(flat_indices[cache_misses]).tolist():
            state, symbol = divmod(flat_index, n_symbols)
            self._table[state, symbol] = self._explore(state, symbol)
        next_states[cache_misses] = self._table.take(flat_indices[cache_misses])
        return next_states

    def _explore(self, state: int, symbol: int) -> int:
        """Return the next state after consuming `symbol` as an insertion, match or substitution."""
        nodes, stems = self._states[state]
        next_nodes: dict[int, int] = {}
        for node, edits in nodes:
            edges = [
                (child, edits + (label != symbol))
                for label, child in self._children[node].items()
            ]
            for target, cost in [(node, edits + 1), *edges]:
                if cost <= next_nodes.get(target, self._reach[target]):
                    next_nodes[target] = cost
        return self._state(next_nodes, dict(stems))

    def _state(self, nodes: dict[int, int], stems: dict[int, int]) -> int:
        """Add nodes reachable by deletions, record matched stems, and return the state's id."""
        stack = list(nodes)
        while stack:
            node = stack.pop()
            for child in self._children[node].values():
                if nodes[node] + 1 < nodes.get(child, self._reach[child] + 1):
                    nodes[child] = nodes[node] + 1
                    stack.append(child)
        whole_words = {}
        for node, edits in nodes.items():
            for term_id, is_stem in self._ending[node]:
                if edits <= stems.get(term_id, self._tolerances[term_id]):
                    (stems if is_stem else whole_words)[term_id] = edits

        state = (frozenset(nodes.items()), frozenset(stems.items()))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._accepted.append(sorted((whole_words | stems).items()))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNEXPLORED)]
                )
        return self._numbers[state]
