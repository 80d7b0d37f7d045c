"""FM-index over sequences of word numbers.

The Burrows-Wheeler transform of the text lies in a wavelet matrix, which answers
"how often does word w occur before position i" for many (w, i) at once. Phrases
are found by backward search, their places by walking to the nearest sampled text
position. All steps work on whole arrays of phrases.
"""

from __future__ import annotations

import numpy as np

#: Every so many-th position of a segment keeps its place in the text.
SAMPLE_EVERY = 8


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling. Zeros end a segment and each counts as
    a symbol of its own, so no comparison runs past the end of a segment."""
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    rank = np.unique(rank, return_inverse=True)[1]
    width = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (len(text) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Counts of a symbol before a position, one level for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.ones: list[np.ndarray] = []
        self.bits = bits
        for level in range(bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` in front of ``position``."""
        start = np.zeros_like(position)
        for ones, level in zip(self.ones, range(self.bits - 1, -1, -1), strict=True):
            zeros = len(ones) - 1 - ones[-1]
            set_bit = ((symbol >> level) & 1).astype(bool)
            start = np.where(set_bit, zeros + ones[start], start - ones[start])
            position = np.where(set_bit, zeros + ones[position], position - ones[position])
        return position - start


class WordIndex:
    """Searches phrases in a text of positive word numbers; zeros end its segments.

    The text must end with a zero, and have at least two symbols.
    """

    def __init__(self, text: np.ndarray):
        order = _suffix_order(text)
        self.last = text[order - 1]  # the word in front of each suffix; order 0 wraps to a zero
        bits = max(1, int(text.max()).bit_length())
        self.ranks = WaveletMatrix(self.last.astype(np.int64), bits)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=(1 << bits) + 1))])
        starts = np.concatenate([[True], text[:-1] == 0])
        sampled = (starts | (np.arange(len(text)) % SAMPLE_EVERY == 0))[order]
        self.sampled = sampled
        self.sample_number = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def _step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[word] + self.ranks.rank(word, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of every occurrence.

        ``phrases`` holds a phrase per row, aligned to the right. Words beyond those
        of the text may occur in phrases; zeros may not, but for the padding.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for step in range(phrases.shape[1]):
            word = phrases[alive, phrases.shape[1] - 1 - step]
            going = lengths[alive] > step
            alive_now, word = alive[going], word[going]
            if not len(alive_now):
                break
            known = word < 1 << self.ranks.bits
            high[alive_now[~known]] = low[alive_now[~known]]
            rows, word = alive_now[known], word[known]
            low[rows], high[rows] = self._step(word, low[rows]), self._step(word, high[rows])
            alive = alive_now[high[alive_now] > low[alive_now]]
        found = np.flatnonzero((high > low) & (lengths > 0))
        counts = (high - low)[found]
        phrase = np.repeat(found, counts)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
        return phrase, self._locate(np.repeat(low[found], counts) + within)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        position = np.zeros(len(row), np.int64)
        walking = np.arange(len(row))
        steps = 0
        while len(walking):
            here = self.sampled[row[walking]]
            done = walking[here]
            position[done] = self.samples[self.sample_number[row[done]]] + steps
            walking = walking[~here]
            row[walking] = self._step(self.last[row[walking]].astype(np.int64), row[walking])
            steps += 1
        return position
