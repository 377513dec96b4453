"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, kept in an array, gives the hash of any
span in one step, so two spans can be compared without their characters and
the longest common extension of two places is found by binary search.  A
fingerprint keeps the prefix hashes at evenly spaced places: it says whether
texts are equal, and how much of them agrees place by place.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: The modulus, 2^31 - 1, keeps products within 64 bits; two bases give two hashes.
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_664_525)
#: A fingerprint keeps this many places at most.
PLACES = 64


@lru_cache(maxsize=4)
def _powers(size: int, k: int) -> np.ndarray:
    power = np.ones(size, np.uint64)
    done, step = 1, np.uint64(BASES[k])
    while done < size:
        more = min(done, size - done)
        power[done : done + more] = power[:more] * step % np.uint64(PRIME)
        done, step = done + more, step * step % np.uint64(PRIME)
    return power


class PrefixHashes:
    """Prefix hashes of one text, for both primes."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        size = 1 << max(12, self.n.bit_length())
        # Sums of terms under 2^32, each congruent to its power times its character; reduced when read.
        self.prefix = []
        for k in (0, 1):
            terms = codes * _powers(size, k)[: self.n]
            terms = (terms & np.uint64(PRIME)) + (terms >> np.uint64(31))
            self.prefix.append(np.r_[np.uint64(0), np.cumsum(terms)])

    def span(self, start: int, end: int, shift: int) -> tuple[int, int]:
        """Hash of the characters from start to end, as if they stood at start + shift."""
        return tuple(
            (int(p[end]) - int(p[start])) * pow(BASES[k], shift, PRIME) % PRIME for k, p in enumerate(self.prefix)
        )

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether the spans of ``length`` at both places hold the same characters."""
        least = max(start, other_start)
        return self.span(start, start + length, least - start) == other.span(other_start, other_start + length, least - other_start)

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from both places on agree."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.equal(start, other, other_start, middle) else (low, middle - 1)
        return low

    def fingerprint(self) -> str:
        """Length, the whole text's two hashes and the first hash at evenly spaced places, in hex."""
        stride = stride_of(self.n)
        whole = "".join(f"{int(p[-1]) % PRIME:08x}" for p in self.prefix)
        places = self.prefix[0][stride : self.n : stride] % np.uint64(PRIME)
        return f"{self.n:x}.{whole}.{places.astype('>u4').tobytes().hex()}"


def stride_of(n: int) -> int:
    """The least power of two that spaces ``PLACES`` places over n characters."""
    return 1 << max(0, (max(1, n) - 1).bit_length() - (PLACES.bit_length() - 1))


def _places(fingerprint: str) -> tuple[int, np.ndarray]:
    n, whole, places = fingerprint.split(".")
    return int(n, 16), np.frombuffer(bytes.fromhex("0" * 8 + places + whole[:8]), ">u4").astype(np.int64)


def likeness(one: str, other: str) -> float:
    """Share of the longer text that agrees with the other place by place, as far as the fingerprints tell."""
    if one == other:
        return 1.0
    (n, a), (m, b) = _places(one), _places(other)
    if not n or not m:
        return 0.0
    stride = max(stride_of(n), stride_of(m))
    # Prefix hashes at common places; the last one is the whole text's.
    ends = [min(k * stride, n, m) for k in range(-(-min(n, m) // stride) + 1)]
    a = np.r_[a[:-1][:: stride // stride_of(n)], a[-1]][: len(ends)]
    b = np.r_[b[:-1][:: stride // stride_of(m)], b[-1]][: len(ends)]
    last = len(ends) - 1 if n == m else min(n, m) // stride
    # Spans between two places agree where the difference of the prefix hashes is the same at both.
    apart = ((a - b) % PRIME).tolist()
    same, at = 0, 0
    while at < last:
        low, high = at, last
        if apart[at + 1] != apart[at]:
            high = at
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if apart[middle] == apart[at] else (low, middle - 1)
        same += ends[low] - ends[at]
        at = low if low > at else at + 1
    # One collision of the short hashes must not pass for equality of different texts.
    return min(same / max(n, m), 1.0 - 1.0 / max(n, m, 2))


@F.pandas_udf(StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([PrefixHashes(t).fingerprint() for t in texts], dtype="object")


@F.pandas_udf(DoubleType())
def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([likeness(a, b) for a, b in zip(one, other, strict=True)], dtype="float64")


def fingerprint_column(text: Column) -> Column:
    """Fingerprint of each whole text; null counts as empty."""
    return _fingerprints.asNondeterministic()(F.coalesce(text, F.lit("")))


def likeness_column(one: Column, other: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1."""
    return _likeness(one, other)
