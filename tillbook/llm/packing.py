"""Pack documents into training sequences using first-fit decreasing bin packing.

`chunk_documents` tokenizes documents and splits only those longer than a sequence. `pack_chunks`
assigns the chunks to random groups and packs each group independently. A random group has the same
length distribution as the corpus, so it packs about as efficiently as the whole corpus would.
`assemble_sequences` concatenates the token ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, parent_indices, to_binary
from tillbook.llm.frames import select_id_and_text
from tillbook.llm.tasks import Batches, map_batches, map_groups, rebatch_by_size
from tillbook.llm.tokens import TextEncoder
from tillbook.operators.skew import Lookup
from tillbook.scratch import create_scratch_table

SEQUENCE_TOKENS = 2048


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of `capacity` tokens plus any remainder.

    Each chunk has `doc_id`, `start` (its offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32). A null or empty text yields only the end id. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_file))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        select_id_and_text(documents),
        partial(_chunk_batches, encoder, end_id, capacity),
        schema,
    )


def pack_chunks(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within that sequence.

    Chunks are laid out contiguously from offset 0; sequence ids are unique but not consecutive. Chunks
    are hashed on `seed`, document id, start and length into groups of about `group_pieces`. Ties in
    length are broken by id and start, so the result doesn't depend on partitioning or retries. The
    exception is a hot key: if null or duplicate ids give more than `group_pieces` chunks the same hash,
    those chunks are distributed by storage position. Other columns are passed through, except any named
    `sequence_id`, `offset`, `packing_group` or `packing_draw`. Empty input produces no rows.
    """
    pieces = create_scratch_table(
        pieces.drop("sequence_id", "offset", "packing_group", "packing_draw")
    )
    num_groups = pieces.count() // group_pieces + 1
    grouped_df = _assign_packing_groups(pieces, num_groups, group_pieces, seed)
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_groups(
        grouped_df, "packing_group", partial(_pack_group, capacity, num_groups), schema
    )


def build_packing_plan(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Chunk and pack documents, replacing each chunk's ids with an `ids_crc32` checksum to avoid shuffling tokens."""
    chunks_df = chunk_documents(documents, tokenizer_file, end_id, capacity)
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(checksums_df, capacity)


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `capacity` and `doc_ids` and `lengths` in chunk order."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()),
            (capacity - F.col("tokens")).cast("int"),
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return sequences_df.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin with enough free space, and return the bin indices and offsets.

    Uses a tournament tree whose leaves hold each bin's free space and whose internal nodes hold the
    maximum of their children, so the first bin that fits is found in one root-to-leaf traversal.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _assign_packing_groups(
    chunks_df: DataFrame, groups: int, group_pieces: int, seed: int
) -> DataFrame:
    """Add a `packing_group` column. The input must be file-backed so row positions are stable across task retries."""
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "length").alias(
        "packing_draw"
    )
    position_hash = F.xxhash64(
        *(
            chunks_df.metadataColumn("_metadata")[field]
            for field in ("file_name", "row_index")
        )
    )
    hot_keys = Lookup(
        chunks_df.groupBy(chunk_hash).count().filter(F.col("count") > group_pieces),
        ["packing_draw"],
    )
    joined_df = hot_keys.join(
        chunks_df.select("*", chunk_hash, position_hash.alias("packing_group")), "left"
    )
    group_hash = F.when(
        hot_keys.frame["count"].isNull(), F.col("packing_draw")
    ).otherwise(F.col("packing_group"))
    return joined_df.select(
        chunks_df["*"], F.pmod(group_hash, groups).alias("packing_group")
    )


def _chunk_batches(
    encoder: Broadcast, end_id: int, capacity: int, batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches):
        ids, doc_offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(doc_offsets) + 1
        first_chunk_indices = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = parent_indices(first_chunk_indices)
        starts = (
            np.arange(len(doc_indices)) - first_chunk_indices[doc_indices]
        ) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary(ids, lengths_to_offsets(lengths)),
            }
        )


def _pack_group(capacity: int, groups: int, pieces: pa.RecordBatch) -> Batches:
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    bins, offsets = first_fit(pieces["length"].to_numpy().tolist(), capacity)
    sequence_ids = np.array(bins) * groups + pieces["packing_group"].to_numpy()
    packed = pieces.drop_columns("packing_group").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    yield packed.append_column("offset", pa.array(offsets))
