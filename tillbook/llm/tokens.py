"""Encode texts as token ids using a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.words import WordCache, split_words, to_strings

# Sample text used to detect whether whitespace affects a tokenizer's output.
_PROBE_TEXT = " It's a  test,\tof 12 words:\r\n\n(naïve) ones\x0b…\x0c'll do. "

_WORDS_PER_CALL = 200


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Encodes texts with the `tokenizers` library, without adding special tokens.

    If the tokenizer discards whitespace, each distinct word is encoded once and the cached ids are
    concatenated for each text. Otherwise, texts are encoded in full.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if np.array_equal(
            _encode(self._tokenizer, [_PROBE_TEXT])[0],
            _encode(self._tokenizer, _PROBE_TEXT.split())[0],
        ):
            self._tokenizer.add_special_tokens(["\n"])
            self._memo = WordCache(partial(_encode_words, self._tokenizer))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        if self._memo:
            return self._memo.expand(split_words(texts))
        return _encode(self._tokenizer, to_strings(texts))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, ids), np.int64)
    )


def _encode_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words in batches, using a newline token as the delimiter since words never contain one."""
    chunks = [
        "\n".join(words[i : i + _WORDS_PER_CALL]) + "\n"
        for i in range(0, len(words), _WORDS_PER_CALL)
    ]
    ids, _ = _encode(tokenizer, chunks)
    is_newline = ids == tokenizer.token_to_id("\n")
    return ids[~is_newline], np.diff(np.flatnonzero(is_newline), prepend=-1) - 1
