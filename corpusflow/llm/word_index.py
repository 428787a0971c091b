"""A full-text index over the words of one shard, for counting phrases.

The text is a sequence of word numbers in which 0 marks the end of a piece. The index
holds its Burrows-Wheeler transform and that of the reversed text. A phrase is an
interval of either: the transform lists there the words before it, or after it, so an
interval leads to those of all phrases one word longer, with their counts.

Suffixes are sorted by their first ``DEPTH`` words only, which is exact for phrases
of up to that length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DEPTH = 8


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` in ascending order and the places they had, equal ones by place.

    Sorting numbers that end in their place is several times as fast as sorting places;
    it needs keys that leave room for them.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    both = keys << bits
    both |= np.arange(len(keys))
    both.sort()
    return both >> bits, both & ((1 << bits) - 1)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of the ``DEPTH`` words that begin there."""
    rank, width = text.astype(np.int64), 1
    while True:
        pairs = rank * (int(rank.max(initial=0)) + 1)
        pairs[:-width] += rank[width:]
        ordered, order = _in_order(pairs)
        width *= 2
        if width >= DEPTH:
            return order
        rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) > 0)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class _Direction:
    """The transform of a text, with the places of each word in it."""

    def __init__(self, transform: np.ndarray):
        self.transform = transform.astype(np.int64)
        self.size = len(transform)
        self._places = self.transform * self.size + np.arange(self.size)
        self._places.sort()

    def step(self, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Bounds of the intervals that result from putting ``words`` in front."""
        wanted = words * self.size + bounds
        # Neighbouring searches run through the same memory when they come in order.
        order = np.argsort(wanted)
        found = np.empty_like(order)
        found[order] = np.searchsorted(self._places, wanted[order])
        return found

    def intervals(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of each row of ``phrases``, read from its last word to its first."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        for words in phrases.T[::-1]:
            low, high = self.step(low, words), self.step(high, words)
        return low, high

    def neighbours(self, low: np.ndarray, high: np.ndarray):
        """``(interval, word, count, smaller)`` of every different word that the transform
        lists in each interval; ``smaller`` counts the words there with a lower number."""
        sizes = high - low
        owners = np.repeat(np.arange(len(low)), sizes)
        width = int(self.transform.max(initial=0)) + 1
        keys, counts = np.unique(
            owners * width + self.transform[_ranges(low, sizes)], return_counts=True
        )
        owners, words = keys // width, keys % width
        before = np.cumsum(counts) - counts
        return owners, words, counts, before - (np.cumsum(sizes) - sizes)[owners]


@dataclass
class Extensions:
    """Phrases one word longer: the phrase each ends with, the word before it, its count."""

    phrase: np.ndarray
    word: np.ndarray
    count: np.ndarray


class WordIndex:
    """Phrase counts of a shard in both directions."""

    def __init__(self, before: np.ndarray, after: np.ndarray):
        self._before, self._after = _Direction(before), _Direction(after)

    @staticmethod
    def packed(text: np.ndarray) -> pa.Buffer:
        """The index of ``text`` as a small Parquet file; ``text`` begins and ends with 0."""
        backwards = text[::-1]
        columns = {
            "before": text[_suffix_order(text) - 1],
            "after": backwards[_suffix_order(backwards) - 1],
        }
        out = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), out, compression="zstd", use_dictionary=False)
        return out.getvalue()

    @classmethod
    def unpacked(cls, content: pa.Buffer) -> WordIndex:
        table = pq.read_table(pa.BufferReader(content))
        return cls(table["before"].to_numpy(), table["after"].to_numpy())

    def extended(self, phrases: np.ndarray) -> Extensions:
        """All phrases that both begin and end with one of ``phrases``, one word longer.

        ``phrases`` holds one phrase of equal length per row. Each is extended by the
        words before it and by the words after it; a longer phrase counts when both
        ways lead to it. Its place in the order of suffixes names it in either.
        """
        low, high = self._before.intervals(phrases)
        owners, words, counts, _ = self._before.neighbours(low, high)
        from_end = self._before.step(low[owners], words)
        right_low, right_high = self._after.intervals(phrases[:, ::-1])
        ahead, next_words, _, smaller = self._after.neighbours(right_low, right_high)
        from_start = np.zeros(self._before.size, bool)
        from_start[(low[ahead] + smaller)[next_words > 0]] = True
        kept = (words > 0) & from_start[from_end]
        return Extensions(owners[kept], words[kept], counts[kept])
