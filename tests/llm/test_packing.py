from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    prose,
    sample_rows,
)
from tillbook.llm import jobs, packing
from tillbook.llm.tokens import TextEncoder, default_tokenizer_file


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_path = str(Path(default_tokenizer_file()).with_name(request.param))
    return TextEncoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)


def reference_token_ids(texts):
    encodings = Tokenizer.from_file(default_tokenizer_file()).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


@given(st.lists(st.integers(1, 10)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 10
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*packing.first_fit(lengths, 10))) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "\n", "\xa0", "'s", "́", "Σ", "<|endoftext|>", "12"])
    )
)
def test_encoder_matches_reference_tokenizer(encoders, fragments):
    encoder, tokenizer = encoders
    text = "".join(fragments)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(1),
        prose(2),
        *(prose(seed, seed) for seed in range(30)),
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, *range(100, 130)]
    chunks_df = add_conflicting_columns(
        packing.chunk_documents(
            make_documents(spark, texts, doc_ids), default_tokenizer_file(), 1, 64
        )
    )
    packed_df = packing.pack_chunks(chunks_df, 64, group_pieces=40)

    actual = []
    for sequence in packing.assemble_sequences(
        packed_df, pad_id=70_000, capacity=64
    ).collect():
        *chunks, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert len(sequence.ids) == 64 * 4 and set(padding) <= {70_000}
        actual += [
            (doc_id, chunk.tobytes()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        ]
    tokenized_docs = zip(doc_ids, reference_token_ids(texts))
    assert_rows_equal(
        actual,
        [
            (doc_id, token_ids[i : i + 64].tobytes())
            for doc_id, token_ids in tokenized_docs
            for i in range(0, len(token_ids), 64)
        ],
    )
    assert_rows_equal(
        packing.pack_chunks(chunks_df.repartition(5), 64, group_pieces=40),
        packed_df.collect(),
    )


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_hot_doc_id_does_not_skew_packing_groups(spark, hot_id):
    chunks_df = spark.range(2999).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id", "0L AS start", "16L AS length"
    )
    packed_chunks = packing.pack_chunks(chunks_df, 64, group_pieces=100).collect()
    assert_rows_equal([chunk[:3] for chunk in packed_chunks], chunks_df.collect())
    assert len({(chunk.sequence_id, chunk.offset) for chunk in packed_chunks}) == len(
        packed_chunks
    )
    assert (
        max(Counter(chunk.sequence_id % 30 for chunk in packed_chunks).values()) < 200
    )


def test_empty_input_returns_no_chunks(spark):
    assert packing.build_packing_plan(
        make_documents(spark, []), default_tokenizer_file(), 1
    ).isEmpty()


def test_packs_all_sample_tokens_contiguously_with_little_padding(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents")
    token_ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_token_ids(row["text"] for row in rows),
        )
    )
    chunks = jobs.pack_documents(spark, sample_dir).collect()
    seq_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.98 * 2048 * len(seq_lengths)
