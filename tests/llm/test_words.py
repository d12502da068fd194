from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.arrays import distinct, slice_by_size
from tillbook.llm.frames import bounded_sample
from tillbook.llm.tasks import rebatch_by_size, rebatch_by_key
from tillbook.llm.words import WordCache, split_words

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x0c\r\xa0"), min_size=1)


def reference_split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string()))
    actual = [
        words.vocabulary.take(codes).to_pylist()
        for codes in np.split(words.codes, words.bounds[1:-1])
    ]
    assert actual == [reference_split_words(text) for text in texts]


@settings(deadline=None)
@given(st.lists(TEXTS))
def test_word_cache_output_is_independent_of_cache_state(batches):
    def encode_code_points(words):
        return np.fromiter(map(ord, "".join(words)), np.int64), np.fromiter(
            map(len, words), np.int64
        )

    cache = WordCache(encode_code_points, capacity=5)
    for texts in batches:
        code_points, offsets = cache.expand(split_words(pa.array(texts, pa.string())))
        actual = [
            "".join(map(chr, encoded_text))
            for encoded_text in np.split(code_points, offsets[1:-1])
        ]
        assert actual == ["".join(reference_split_words(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)))
def test_distinct_returns_sorted_unique_keys_and_inverse_indices(keys):
    unique_keys, inverse_indices = distinct(np.array(keys, np.int64))
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[inverse_indices].tolist() == keys
    )


def test_oversized_item_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 3, 9, 1, 0]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    keys.sort()
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))


def test_rebatch_by_size_is_independent_of_input_batch_size():
    texts = pa.table({"text": ["x" * (i * 37 % 900) for i in range(50)]})
    small_batch_result, large_batch_result = (
        [
            batch["text"].to_pylist()
            for batch in rebatch_by_size(texts.to_batches(size), 3000)
        ]
        for size in (3, 50)
    )
    assert (
        small_batch_result == large_batch_result
        and sum(small_batch_result, []) == texts["text"].to_pylist()
    )


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(5000, numPartitions=count), 40, "id").collect()
        for count in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )
