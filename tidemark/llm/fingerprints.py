"""Document fingerprints by winnowing, with Spark's own functions only.

A text's words are hashed, each k consecutive words get a rolling (cyclic
polynomial) hash, and of each window of consecutive hashes the smallest is
chosen, the rightmost if several are equal. Any passage of k + window - 1 words
that two texts share leaves at least one common hash in their fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words longer than this are cut into pieces, so that text without spaces has several.
LONGEST_WORD = 24
_LAST = 2**31 - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _rotated(hashed: Column, by: int) -> Column:
    return F.shiftleft(hashed, by).bitwiseOR(F.shiftrightunsigned(hashed, 64 - by)) if by else hashed


def _grams(words: Column, k: int) -> Column:
    """A long for each k consecutive word hashes: 31 bits of hash, then the position counted down."""

    def gram(_: Column, i: Column) -> Column:
        total = _rotated(F.get(words, i), k - 1)
        for j in range(1, k):
            total = total.bitwiseXOR(F.coalesce(_rotated(F.get(words, i + j), k - 1 - j), F.lit(0).cast("long")))
        return F.shiftleft(F.shiftrightunsigned(F.xxhash64(total), 33), 31).bitwiseOR((F.lit(_LAST) - i).cast("long"))

    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.lit(1))), gram)


def winnow(text: Column, k: int = 5, window: int = 8) -> Column:
    """The chosen hashes of a text and their positions: array<struct<hash int, position int>>.

    Positions count words from 0. A text of fewer than k words has one hash of
    all its words; a null text, or one of white space only, has none. The window
    must be a power of two.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")

    def least(mins: Column, reach: int) -> Column:
        """mins[i]: the least of `reach` grams from i on; widen until it is the whole window."""
        if reach == window:
            return F.slice(mins, 1, F.greatest(F.size(mins) - (window - 1), F.lit(1)))
        wider = F.transform(mins, lambda x, i: F.least(x, F.get(mins, i + reach)))
        return _let(wider, lambda m: least(m, 2 * reach))

    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(\S{{1,{LONGEST_WORD}}})")),
                        lambda w: F.xxhash64(w))
    chosen = _let(words, lambda w: _let(_grams(w, k), lambda g: least(g, 1)))
    return F.transform(F.array_distinct(chosen), lambda x: F.struct(
        F.shiftright(x, 31).cast("int").alias("hash"),
        (F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST).cast("long"))).cast("int").alias("position")))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of hashes; 1 if both are empty."""
    return _let(F.size(F.array_intersect(a, b)), lambda common: F.when(
        (F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
            common / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)) - common)))


def digest(hashes: Column) -> Column:
    """A short string that is equal for equal arrays of hashes."""
    return F.sha2(F.array_join(hashes.cast("array<string>"), " "), 256)
