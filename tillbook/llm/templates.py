"""Convert texts to token templates in which numbers, names and units are replaced by typed slots."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import WordCache, hash_strings, split_words

# The token type is stored in the two lowest bits of its hash.
WORD, NUMBER, NAME, UNIT = range(4)
_KIND_MASK = np.uint64(3)

# English number words, and units that can appear next to a number.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
_UNIT_SYMBOLS = "% $ € £ ¥ ° mm cm m km ft yd mi mg g kg lb lbs oz ml l s sec min h hr hrs mph".split()
_UNIT_NOUNS = """cent dollar euro pound millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch
    foot yard mile gram kilogram ounce ton tonne liter litre gallon cup second minute hour day week month year
    degree""".split()
UNITS = [
    *_UNIT_SYMBOLS,
    *_UNIT_NOUNS,
    *(f"{noun}s" for noun in _UNIT_NOUNS),
    "feet",
    "inches",
    "percent",
]

# Newlines are matched as tokens because they delimit the input words during tokenization.
_TOKEN = re.compile(r"\n|[^\W\d_]+|\d+(?:[.,]\d+)*|[%$€£¥°]")


class Tokens(NamedTuple):
    """Tokenized texts. `values` holds hashes of the lower-cased tokens; `template` replaces slots with their type."""

    values: np.ndarray
    template: np.ndarray
    bounds: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        return self.values != self.template


class Canonicaliser:
    """Tokenizes texts into words, numbers and unit symbols, dropping other punctuation.

    Any capitalised word is treated as a name, since names are indistinguishable from other words at the
    start of a sentence. Units are only recognised next to a number.
    """

    def __init__(self) -> None:
        self._memo = WordCache(_typed_hashes)

    def __call__(self, texts: pa.Array) -> Tokens:
        hashes, offsets = self._memo.expand(split_words(texts))
        types = (hashes & _KIND_MASK).astype(np.uint8)
        values = hashes & ~_KIND_MASK
        unit_indices = np.flatnonzero(types == UNIT)
        after_number = (types[unit_indices - 1] == NUMBER) & ~np.isin(
            unit_indices, offsets
        )
        before_number = (
            types.take(unit_indices + 1, mode="clip") == NUMBER
        ) & ~np.isin(unit_indices + 1, offsets)
        types[unit_indices[~(after_number | before_number)]] = WORD
        return Tokens(values, np.where(types == WORD, values, types), offsets)


def _typed_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    matches = pa.array(_TOKEN.findall("\n".join([*words, ""])), pa.string())
    is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
    tokens = matches.filter(~is_newline)
    lowered = pc.utf8_lower(tokens)
    starts_with_digit = pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1))
    is_number = pc.or_(starts_with_digit, pc.is_in(lowered, pa.array(NUMBER_WORDS)))
    masks = is_number, pc.is_in(lowered, pa.array(UNITS)), pc.utf8_is_title(tokens)
    types = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        [NUMBER, UNIT, NAME],
        WORD,
    )
    return (
        hash_strings(lowered) & ~_KIND_MASK | types.astype(np.uint64),
        np.diff(np.flatnonzero(is_newline), prepend=-1) - 1,
    )
