"""Counts of word sequences in an acyclic automaton.

The automaton reads up to three words. Its start state has an arc per first word, each leading to arcs
for the second word, and those to a state with the last arcs, which carry the counts. The empty word
stands where a sequence ends early. States with a single equal arc are stored once. Sequences are kept
in order, so all that begin alike are neighbours, and how often a shorter sequence occurs is the sum
over that range.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

PAIR = np.int64(32)


def _keys(words: np.ndarray, labels: int) -> tuple[np.ndarray, np.ndarray | None]:
    """One number per row of three words, in the same order as the rows. With too many labels for
    three to fit, the first two words count by their rank among all pairs, which are returned."""
    bits = labels.bit_length()
    if 3 * bits < 64:
        return (words[0] << bits | words[1]) << bits | words[2], None
    pairs, rank = np.unique(words[0] << PAIR | words[1], return_inverse=True)
    return rank << PAIR | words[2], pairs


def _words(keys: np.ndarray, labels: int, pairs: np.ndarray | None) -> np.ndarray:
    """The rows of three words that ``_keys`` numbered."""
    if pairs is None:
        bits = labels.bit_length()
        mask = (1 << bits) - 1
        return np.stack([keys >> 2 * bits, keys >> bits & mask, keys & mask])
    first = pairs[keys >> PAIR]
    return np.stack([first >> PAIR, first & 0xFFFFFFFF, keys & 0xFFFFFFFF])


@dataclass
class CountTransducer:
    """``labels`` are the words in byte order, the empty word first. Arcs name words by their place.

    ``first`` and ``second`` are the words of the arcs up to the last state, one entry per pair;
    ``state`` is the state reached. The arcs of state ``i`` are ``last[bounds[i]:bounds[i + 1]]`` with
    their ``counts``.
    """

    labels: list[bytes]
    first: np.ndarray
    second: np.ndarray
    state: np.ndarray
    bounds: np.ndarray
    last: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, labels: list[bytes], words: np.ndarray, counts: np.ndarray | None = None) -> "CountTransducer":
        """From rows of three words (places in ``labels``) in any order, and a count each (1 when left
        out); equal rows are added up."""
        keys, pairs = _keys(words, len(labels))
        if counts is None:
            keys, counts = np.unique(keys, return_counts=True)
        elif len(keys):
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            new = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, counts = keys[new], np.add.reduceat(counts[order], new)
        return cls.of_sorted(labels, _words(keys, len(labels), pairs), counts)

    @classmethod
    def of_sorted(cls, labels: list[bytes], words: np.ndarray, counts: np.ndarray) -> "CountTransducer":
        """From distinct rows of three words in order, and a count each."""
        new = (np.diff(words[0], prepend=-1) != 0) | (np.diff(words[1], prepend=-1) != 0)
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(new))
        # A state with one arc is known by that arc; the others follow in order.
        alone = (sizes == 1) & (counts[starts] < 1 << 31)
        single = starts[alone]
        arcs, shared = np.unique(words[2][single] << PAIR | counts[single], return_inverse=True)
        state = np.empty(len(starts), dtype=np.int64)
        state[alone] = shared
        state[~alone] = len(arcs) + np.arange(np.count_nonzero(~alone))
        own = np.repeat(~alone, sizes)
        widths = np.concatenate([[0], np.ones(len(arcs), dtype=np.int64), sizes[~alone]])
        return cls(
            labels,
            words[0][starts],
            words[1][starts],
            state,
            np.cumsum(widths),
            np.concatenate([arcs >> PAIR, words[2][own]]),
            np.concatenate([arcs & 0xFFFFFFFF, counts[own]]),
        )

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """All sequences in order, as rows of three words, and their counts."""
        sizes = np.diff(self.bounds)[self.state]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        arcs = np.repeat(self.bounds[self.state], sizes) + within
        words = np.stack([np.repeat(self.first, sizes), np.repeat(self.second, sizes), self.last[arcs]])
        return words, self.counts[arcs]

    def prefix_counts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Every distinct beginning of ``length`` words and the sum of the counts in its range."""
        words, counts = self.rows()
        words, counts = words[:, words[length - 1] > 0], counts[words[length - 1] > 0]
        if not len(counts):
            return words[:length], counts
        new = np.any(np.diff(words[:length], axis=1, prepend=-1) != 0, axis=0)
        starts = np.flatnonzero(new)
        return words[:length, starts], np.add.reduceat(counts, starts)

    def part(self, start: int, stop: int) -> "CountTransducer":
        """The automaton of the pairs from ``start`` up to ``stop``, with the words that it uses."""
        piece = CountTransducer(
            self.labels, self.first[start:stop], self.second[start:stop], self.state[start:stop],
            self.bounds, self.last, self.counts,
        )
        words, counts = piece.rows()
        used = np.unique(np.append(words, 0))
        place = np.zeros(len(self.labels), dtype=np.int64)
        place[used] = np.arange(len(used))
        return self.of_sorted([self.labels[i] for i in used], place[words], counts)

    def place(self, pair: tuple[bytes, bytes]) -> int:
        """The first of the pairs that doesn't come before ``pair``."""
        one, two = (bisect_left(self.labels, word) for word in pair)
        known = one < len(self.labels) and self.labels[one] == pair[0]
        return int(np.searchsorted(self.first << PAIR | self.second, one << 32 | (two if known else 0)))

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """The counts of given sequences (rows of three words); 0 for those it doesn't hold."""
        rows, counts = self.rows()
        keys, _ = _keys(np.concatenate([rows, words], axis=1), len(self.labels))
        held, asked = keys[: len(counts)], keys[len(counts) :]
        at = np.minimum(np.searchsorted(held, asked), max(len(held) - 1, 0))
        return np.where(held[at] == asked, counts[at], 0) if len(held) else np.zeros(len(asked), int)


def union(parts: list[CountTransducer]) -> CountTransducer:
    """One automaton of all sequences in ``parts``, their counts added up."""
    labels = sorted(set().union(*(p.labels for p in parts)))
    place = {label: i for i, label in enumerate(labels)}
    words, counts = [], []
    for part in parts:
        rows, n = part.rows()
        words.append(np.array([place[label] for label in part.labels], dtype=np.int64)[rows])
        counts.append(n)
    return CountTransducer.of(labels, np.concatenate(words, axis=1), np.concatenate(counts))
