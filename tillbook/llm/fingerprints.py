"""Threshold-scaled sketches of texts (FracMinHash; Irber and others, 2022), in built-in expressions only.

A sketch holds every shingle hash that lies in the lowest `1 / scale` of the hash range. It therefore
grows with its text, and a shingle is kept either in all texts or in none. That is why sketches merge
by union, and why the share of a paragraph that occurs in a book can be estimated from them, which a
sketch of fixed size cannot do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.frames import sanitize_text

SCALE = 8
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sorted, distinct kept hashes of a text's shingles of lower-cased words.

    A text shorter than a shingle is one shingle. Null and blank texts have an empty sketch, as may any
    text with only a few times `scale` words. The work is linear in the length of the text.
    """
    kept = _below_threshold(scale)

    def shingle_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda at: F.xxhash64(
                *(F.get(words, at + step) for step in range(shingle_words))
            ),
        )

    # A one-element array binds the words to a variable; written inline, they would be split anew for each shingle.
    words = F.array_remove(F.split(F.lower(sanitize_text(text)), r"\s+"), "")
    hashes = F.flatten(
        F.transform(
            F.filter(F.array(words), lambda found: F.size(found) > 0), shingle_hashes
        )
    )
    return F.sort_array(F.array_distinct(F.filter(hashes, kept)))


def merge(one: Column | str, other: Column | str) -> Column:
    """The sketch of the shingles of both texts. Both sketches must have the same scale."""
    return F.sort_array(F.array_union(one, other))


def downsample(hashes: Column | str, scale: int) -> Column:
    """The sketch that the same text has at a larger `scale`."""
    return F.filter(hashes, _below_threshold(scale))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of the shingles of `part` that occur in `whole`; null if `part` is empty or either null."""
    return F.try_divide(
        F.array_size(F.array_intersect(part, whole)), F.array_size(part)
    )


def jaccard_similarity(one: Column | str, other: Column | str) -> Column:
    """The estimated Jaccard similarity of two texts' shingles; null if both sketches are empty or either null."""
    return F.try_divide(
        F.array_size(F.array_intersect(one, other)),
        F.array_size(F.array_union(one, other)),
    )


def to_text(hashes: Column | str) -> Column:
    """A sketch as hexadecimal numbers with spaces between them."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), " ")


def from_text(fingerprint: Column | str) -> Column:
    """The sketch that `to_text` wrote."""
    numbers = F.array_remove(F.split(fingerprint, " "), "")
    return F.transform(numbers, lambda digits: F.conv(digits, 16, -10).cast("long"))


def _below_threshold(scale: int) -> Callable[[Column], Column]:
    """The test for a hash, read as unsigned, to lie in the lowest `1 / scale` of its range."""
    if scale < 1:
        raise ValueError(f"scale must be at least 1, not {scale}")
    sign = -(1 << 63)
    return lambda value: value.bitwiseXOR(sign) <= sign + (1 << 64) // scale - 1
