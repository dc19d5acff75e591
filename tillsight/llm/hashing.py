"""Hash every word of many texts at once, and fixed-size filters over such hashes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The six ASCII white-space characters; all other bytes belong to words.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII characters other than letters and digits part words where punctuation does not matter.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Lower case for A-Z only.
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), range(65, 91)).astype(np.uint8)

_BLOCK = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS = _powers(_BASE, _BLOCK + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


@dataclass
class Words:
    """Words of several texts in order: 64-bit hashes, places in ``data``, and where each text's words begin."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_words(texts: Sequence[str | None], breaks: np.ndarray = WHITE, western: bool = False) -> Words:
    """Hash all words, A-Z in lower case; ``breaks`` says which bytes part words. Null texts have no words.

    ``western`` puts the accented capitals of Western European languages in lower case too.

    A word's hash is a polynomial over its bytes, taken from running sums, a
    few megabytes at a time; words longer than that are hashed in pieces.
    """
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    if western:
        data = data.copy()
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        data[1:][capital] += 0x20
    limits = np.cumsum([0, *(len(text) + 1 for text in raw)])
    inside = np.concatenate([[False], ~breaks[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]

    hashes = np.zeros(len(starts), np.uint64)
    for begin in range(0, len(data), _BLOCK):
        values = _BYTE_VALUES[LOWER[data[begin : begin + _BLOCK]]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _POWERS[: len(values)])])
        first, last = np.searchsorted(ends, begin, "right"), np.searchsorted(starts, begin + len(values))
        a = np.maximum(starts[first:last] - begin, 0)
        b = np.minimum(ends[first:last] - begin, len(values))
        # The power of the word's own offset keeps the pieces of a word that spans blocks apart.
        hashes[first:last] += (sums[b] - sums[a]) * _INVERSES[a] * _POWERS[np.maximum(begin - starts[first:last], 0) % _BLOCK]
    return Words(data, mix(hashes), starts, ends, np.searchsorted(starts, limits))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring values."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i : i + count]
    return mix(total)


def run_hashes(words: Words) -> np.ndarray:
    """One hash for the word sequence of each text; 0 for texts without words."""
    sizes = np.diff(words.bounds)
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * _POWERS[place % _BLOCK])])
    return mix(sums[words.bounds[1:]] - sums[words.bounds[:-1]])


class Sieve:
    """A bit set of fixed size (8 MB) over 64-bit hashes: never misses a member, may let others through."""

    BITS = 1 << 26

    def __init__(self, words: np.ndarray):
        self.words = words

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(self.BITS - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    @classmethod
    def of(cls, hashes: DataFrame) -> Sieve:
        """The sieve of a one-column table of 64-bit hashes, put together by Spark; its size bounds what the driver receives."""
        value = F.col(hashes.columns[0])
        bit = F.expr(f"shiftleft(1L, CAST(`{hashes.columns[0]}` & 63 AS INT))")
        word = F.shiftright(value.bitwiseAND(F.lit(cls.BITS - 1)), 6).cast("int")
        rows = hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        words = np.zeros(cls.BITS // 64, np.uint64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(words)
