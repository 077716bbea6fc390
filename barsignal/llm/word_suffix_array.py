"""A suffix array over word ids, with vectorized binary search for batches of test suffixes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barsignal.llm.arrays import change_mask, argsort_rows, segment_ids, concat_ranges

_SEARCHED_AT_ONCE = 1 << 19


class Matches(NamedTuple):
    """Test suffixes whose first ``length`` words match, and their matching ranges in the suffix array."""

    length: int
    tests: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Matches":
        """Return the matches selected by a mask, index array or slice."""
        return Matches(
            self.length, self.tests[selector], self.lows[selector], self.highs[selector]
        )


class PrefixIndex:
    """Test suffixes sorted by prefix, so that one binary search filters out most of them in any shard.

    Attributes:
        length: Prefix length: the number of words that fit in one integer at ``bits`` each, up to ``max_length``.
        tests: Start positions of the suffixes with at least ``length`` words.
        keys: The prefix of each of those suffixes, bit-packed into an integer.
    """

    def __init__(self, words: np.ndarray, max_length: int):
        self.bits = int(words.max(initial=1)).bit_length()
        self.length = min(63 // self.bits, max_length)
        keys = self.packed(words)
        full_prefix_starts = np.flatnonzero(keys % (1 << self.bits))
        self.tests = full_prefix_starts[np.argsort(keys[full_prefix_starts])].astype(
            np.int32
        )
        self.keys = keys[self.tests]

    def packed(self, words: np.ndarray) -> np.ndarray:
        """Pack each suffix's prefix into an order-preserving integer key. Words after a 0 are treated as 0."""
        keys = np.zeros(len(words), np.int64)
        is_active = True
        for offset in range(self.length):
            word = np.roll(words, -offset) * is_active
            keys = keys << self.bits | word
            is_active = word > 0
        return keys


class WordSuffixArray:
    """Suffix array of a zero-terminated sequence of word ids. The sentinel 0 matches nothing, including itself."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.suffixes = argsort_rows(words)
        # Prefix doubling: each round sorts only the suffixes that are still tied.
        positions = np.arange(len(words))
        rank = np.empty(len(words), np.int64)
        prefix_length = 1
        is_group_start = change_mask(words[self.suffixes]) | (words[self.suffixes] == 0)
        while len(positions):
            rank[self.suffixes[positions]] = np.maximum.accumulate(
                positions * is_group_start
            )
            positions = positions[~(is_group_start & np.roll(is_group_start, -1))]
            tied_suffixes = self.suffixes[positions]
            first_rank = rank[tied_suffixes]
            second_rank = rank[tied_suffixes + prefix_length]
            order = argsort_rows(first_rank, second_rank)
            self.suffixes[positions] = tied_suffixes[order]
            is_group_start = change_mask(first_rank[order], second_rank[order])
            prefix_length = 2 * prefix_length

    def unsearched(self, suffixes: np.ndarray) -> Matches:
        """Return initial zero-length matches for the test suffixes, each spanning the whole suffix array."""
        return Matches(
            0,
            suffixes,
            np.broadcast_to(0, len(suffixes)),
            np.broadcast_to(len(self.words), len(suffixes)),
        )

    def find_openings(self, prefix_index: PrefixIndex) -> Matches:
        """Return matches for the test suffixes whose indexed prefix occurs in the suffix array."""
        keys = prefix_index.packed(self.words)[self.suffixes]
        lows = keys.searchsorted(prefix_index.keys)
        match_indices = np.flatnonzero(
            keys.take(lows, mode="clip") == prefix_index.keys
        )
        highs = keys.searchsorted(prefix_index.keys[match_indices], side="right")
        test_suffixes = prefix_index.tests[match_indices].astype(np.int64)
        return Matches(
            prefix_index.length, test_suffixes, lows[match_indices], highs
        ).where(argsort_rows(test_suffixes))

    def search(
        self, test_words: np.ndarray, start: Matches, complete_up_to: int
    ) -> Iterator[Matches]:
        """Extend matches for suffixes of ``test_words`` one word at a time, yielding the matches at each length.

        Beyond length ``complete_up_to``, a test suffix is pruned once all its occurrences are contained in
        those of the preceding suffix. This makes a long verbatim copy take linear rather than quadratic time.
        To bound memory, suffixes are processed in batches, each starting from ``start.length``.
        """
        for batch_start in range(0, len(start.tests), _SEARCHED_AT_ONCE):
            matches = start.where(slice(batch_start, batch_start + _SEARCHED_AT_ONCE))
            while len(matches.tests):
                if matches.length:
                    yield matches
                matches = self._extended(
                    test_words, matches, may_leave_out=matches.length >= complete_up_to
                )

    def occurrences(
        self, matches: Matches
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign ids to the distinct matched n-grams. Return each test suffix's id and all (id, position) pairs."""
        lows, first_indices, ngram_ids = np.unique(
            matches.lows, return_index=True, return_inverse=True
        )
        sizes = matches.highs[first_indices] - lows
        return ngram_ids, segment_ids(sizes), self.suffixes[concat_ranges(lows, sizes)]

    def _extended(
        self, test_words: np.ndarray, matches: Matches, may_leave_out: bool
    ) -> Matches:
        """Extend the matches by one word, pruning redundant ones if ``may_leave_out`` is set."""
        matches = matches.where(test_words[matches.tests + matches.length] > 0)
        word = test_words[matches.tests + matches.length]
        lows = self._bisect(matches.lows, matches.highs, matches.length, word)
        highs = self._bisect(lows, matches.highs, matches.length, word + 1)
        keep_mask = lows < highs
        if may_leave_out:
            keep_mask[1:] &= (np.diff(matches.tests) > 1) | (
                (highs - lows)[:-1] < (matches.highs - matches.lows)[1:]
            )
        return Matches(matches.length + 1, matches.tests, lows, highs).where(keep_mask)

    def _bisect(
        self, lows: np.ndarray, highs: np.ndarray, offset: int, word: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first suffix in each range whose word id at ``offset`` is at least ``word``."""
        lows, highs = lows.copy(), highs.copy()
        active = np.flatnonzero(lows < highs)
        while len(active):
            middle = (lows[active] + highs[active]) >> 1
            is_below = self.words[self.suffixes[middle] + offset] < word[active]
            lows[active[is_below]] = middle[is_below] + 1
            highs[active[~is_below]] = middle[~is_below]
            active = active[lows[active] < highs[active]]
        return lows
