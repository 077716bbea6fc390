"""Vectorized tokenization and word hashing for batches of texts, using flat arrays."""

import sys
from functools import cache, lru_cache

import numpy as np

from barsignal.llm.arrays import hash64, lengths_to_offsets, segment_ids, find_true_runs

#: Character classes. Letters in caseless scripts are classified as ``LOWER``.
SPACE, SYMBOL, DIGIT, LOWER, UPPER = range(5)

_HASH_BASE = 0x9E3779B97F4A7C15


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return text.decode(errors="replace")


def code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a newline on both sides and return the concatenated code points and text offsets."""
    padded = [f"\n{decoded(text)}\n" for text in texts]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, padded)))


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    kinds = np.full(len(characters), SYMBOL, np.uint8)
    kinds[np.strings.isspace(characters)] = SPACE
    kinds[np.strings.isdecimal(characters)] = DIGIT
    kinds[is_letter] = LOWER
    kinds[is_letter & np.strings.isupper(characters)] = UPPER
    return kinds


@cache
def folded_characters(lowest_kind: int) -> np.ndarray:
    """Return a lookup table that lowercases code points and maps classes below ``lowest_kind`` to 0."""
    kinds = character_kinds()
    folded = np.where(kinds >= lowest_kind, np.arange(len(kinds), dtype=np.uint32), 0)
    uppercase_codes = np.flatnonzero(kinds == UPPER)
    folded[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return folded


class Words:
    """Alphanumeric tokens in a batch of texts. Any substring of a word can be hashed in constant time.

    Attributes:
        codes, offsets: The code points and text offsets returned by ``code_points``.
        starts, ends: The start and end offsets of each word in ``codes``.
        counts: The number of words in each text.
        text: The index of the text that contains each word.
    """

    def __init__(self, texts: list[bytes]):
        self.codes, self.offsets = code_points(texts)
        folded = folded_characters(DIGIT).take(self.codes)
        self.starts, self.ends = find_true_runs(folded != 0)
        self.counts = np.diff(self.starts.searchsorted(self.offsets))
        self.text = segment_ids(self.counts)
        powers, self._inverse_powers = _hash_powers(len(folded).bit_length())
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(folded * powers[: len(folded)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive hash of each word."""
        return self._hash(self.starts, self.ends)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word."""
        return self._hash(self.starts, np.minimum(self.starts + length, self.ends))

    def suffix_hashes(self, length: int) -> np.ndarray:
        """Hash the last ``length`` characters of each word."""
        return self._hash(np.maximum(self.ends - length, self.starts), self.ends)

    def origins(self, text: np.ndarray) -> np.ndarray:
        """Return the offset in ``codes`` of each text's first character, given the text indices."""
        return self.offsets[text] + 1

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


@lru_cache(maxsize=2)
def _hash_powers(size_bits: int) -> list[np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return [np.cumprod(np.full(1 << size_bits, base, np.uint64)) for base in bases]
