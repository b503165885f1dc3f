"""A compressed full-text index of word sequences: backward search over a wavelet matrix.

The index answers, for many positions at once, which suffixes start with a word
followed by what the last answer started with. Suffixes are sorted by their
first 64 words, which is exact for searches of up to that length.
"""

from __future__ import annotations

import numpy as np

SORTED_WORDS = 64


class FMIndex:
    """``codes``: words as numbers from 1, with 0 after each sequence."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.size = codes.astype(np.int64), len(codes)
        #: By length 1, 2, 4, ...: a number for each position, in the order of the words from there on.
        self.ranks = {1: self.codes}
        rank, length = self.codes, 1
        while length < SORTED_WORDS:
            rank, length = self._joined(rank, rank, length), 2 * length
            self.ranks[length] = rank
        self.suffixes = np.argsort(rank, kind="stable")
        last = self.codes[self.suffixes - 1]
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for level in reversed(range(max(1, int(self.codes.max(initial=0)).bit_length()))):
            bit = last >> level & 1
            packed = np.packbits(np.append(bit, np.zeros(64 + -len(bit) % 64, np.int64)).astype(bool), bitorder="little").view(np.uint64)
            ones = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((level, packed, ones, int(len(bit) - bit.sum())))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        every = np.arange(int(self.codes.max(initial=0)) + 1)
        count = np.bincount(self.codes, minlength=len(every))
        self.before = np.cumsum(count) - count - self._walk(every, np.zeros(len(every), np.int64))

    def _joined(self, rank: np.ndarray, then: np.ndarray, after: int) -> np.ndarray:
        """Ranks by ``rank`` here, then by ``then`` so many words later."""
        later = np.zeros(self.size, np.int64)
        later[: max(self.size - after, 0)] = then[after:] + 1
        return np.unique(rank * (int(then.max(initial=0)) + 2) + later, return_inverse=True)[1]

    def _walk(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, ones, zeros in self.levels:
            word = at >> 6
            rank = ones[word] + np.bitwise_count(packed[word] & (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            at = np.where(code >> level & 1, zeros + rank, at - rank)
        return at

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``code`` and go on as those from low to high (exclusive) start."""
        both = self.before[np.append(code, code)] + self._walk(np.append(code, code), np.append(low, high))
        return both[: len(code)], both[len(code) :]

    def groups(self, length: int) -> np.ndarray:
        """Where runs of suffixes begin that share their first ``length`` words (63 at most)."""
        rank, done = np.zeros(self.size, np.int64), 0
        for part in sorted(self.ranks, reverse=True):
            if length - done >= part:
                rank, done = self._joined(rank, self.ranks[part], done) if done else self.ranks[part], done + part
        own = rank[self.suffixes]
        return np.flatnonzero(np.append(True, own[1:] != own[:-1]))


def smallest_owners(codes: np.ndarray, first: np.ndarray, size: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For each position that starts a window of a sequence, the smallest owner of a sequence that has the window; -1 elsewhere.

    Sequences (by first position and size) are streamed through their index
    from the right, all at once: a word is put before the last match, which is
    then shortened to one word less than a window.
    """
    index = FMIndex(codes)
    out = np.full(len(codes), -1)
    of_position = np.full(len(codes), np.iinfo(np.int64).max)
    of_position[np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)] = np.repeat(owner, size)
    whole, shorter = index.groups(window), np.append(index.groups(window - 1), len(codes))
    least = np.minimum.reduceat(of_position[index.suffixes], whole)

    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    low, high = np.zeros(len(size), np.int64), np.full(len(size), len(codes))
    for step in range(int(size[0])):
        n = int(np.searchsorted(-size, -step))  # sequences that have a word left
        at = first[:n] + size[:n] - 1 - step
        low, high = index.extend(index.codes[at], low[:n], high[:n])
        if step >= window - 1:
            out[at] = least[np.searchsorted(whole, low, side="right") - 1]
            group = np.searchsorted(shorter, low, side="right")
            low, high = shorter[group - 1], shorter[group]
    return out
