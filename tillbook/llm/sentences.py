"""Split texts into sentences, each represented as a set of normalised words."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from tillbook.llm.words import Words, split_words, to_strings

# Longer spans without terminal punctuation are split into multiple sentences.
MAX_SENTENCE_WORDS = 40

# Minimum number of consecutive single letters to treat as one spaced-out word, e.g. "w o r d".
_SPACED_LETTERS = 4


class Sentences(NamedTuple):
    """The distinct `words` of each sentence, and the sentence offsets of each text."""

    words: Words
    text_bounds: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts on terminal punctuation and newlines. Words are lower-cased and stripped of non-letters."""
    words = split_words(
        pc.replace_substring(pc.ascii_trim_whitespace(texts), "\n", ".\n")
    )
    is_terminal = pc.is_in(
        pc.utf8_slice_codeunits(words.vocabulary, -1),
        pa.array(list(".!?"), words.vocabulary.type),
    )
    is_start = np.append(True, is_terminal.to_numpy(zero_copy_only=False)[words.codes])
    is_start[words.bounds] = True
    span_offsets = np.flatnonzero(is_start)
    for span in np.flatnonzero(np.diff(span_offsets) > MAX_SENTENCE_WORDS):
        is_start[span_offsets[span] : span_offsets[span + 1] : MAX_SENTENCE_WORDS] = (
            True
        )

    words = _join_spaced_letters(
        words._replace(vocabulary=_normalise_vocabulary(words.vocabulary))
    )
    encoded = words.vocabulary.dictionary_encode()
    cumulative_starts = lengths_to_offsets(is_start[:-1])
    pairs = np.sort(
        (cumulative_starts[1:] - 1) << 32 | encoded.indices.to_numpy()[words.codes]
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    return Sentences(
        Words(encoded.dictionary, pairs & 0xFFFFFFFF, run_offsets(pairs >> 32)),
        cumulative_starts[words.bounds],
    )


def concat_sentences(parts: Sequence[Sentences]) -> Sentences:
    """Concatenate the sentences of multiple text slices, merging their vocabularies."""
    encoded = pa.concat_arrays(
        [part.words.vocabulary for part in parts]
    ).dictionary_encode()
    code_maps = np.split(
        encoded.indices.to_numpy(),
        lengths_to_offsets([len(part.words.vocabulary) for part in parts])[1:-1],
    )
    codes = np.concatenate(
        [code_map[part.words.codes] for code_map, part in zip(code_maps, parts)]
    )
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(part.words.bounds) for part in parts])
    )
    text_offsets = lengths_to_offsets(
        np.concatenate([np.diff(part.text_bounds) for part in parts])
    )
    return Sentences(Words(encoded.dictionary, codes, offsets), text_offsets)


def _normalise_vocabulary(vocabulary: pa.Array) -> pa.Array:
    lowered = pc.ascii_rtrim(pc.utf8_lower(vocabulary), ".,")
    non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    return pc.replace_with_mask(
        lowered,
        non_alpha,
        pc.replace_substring_regex(lowered.filter(non_alpha), r"\PL+", ""),
    )


def _join_spaced_letters(words: Words) -> Words:
    is_single_letter = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    runs = run_offsets(np.where(is_single_letter, parent_indices(words.bounds), -1))
    codes, joined_words = words.codes.copy(), []
    for run in np.flatnonzero(
        is_single_letter[runs[:-1]] & (np.diff(runs) >= _SPACED_LETTERS)
    ):
        letter_span = slice(runs[run], runs[run + 1])
        codes[letter_span] = len(words.vocabulary) + len(joined_words)
        joined_words.append(
            "".join(to_strings(words.vocabulary.take(words.codes[letter_span])))
        )
    return Words(
        pa.concat_arrays(
            [words.vocabulary, pa.array(joined_words, words.vocabulary.type)]
        ),
        codes,
        words.bounds,
    )
