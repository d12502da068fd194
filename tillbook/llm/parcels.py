"""Messages of compressed integer arrays, shuffled as one row per recipient.

Counting and scoring n-grams moves a few integers per corpus token. Shuffling them as individual rows
would take many times the size of the corpus; batched into messages, they take a few bytes each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tillbook.llm.arrays import run_offsets
from tillbook.llm.tasks import SLICE_BYTES, Batches

COLUMNS = "address long, kind string, sender long, content array<binary>"
_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "kind": pa.string(),
        "sender": pa.int64(),
        "content": pa.list_(pa.binary()),
    }
)

# Matches as short as a single 4-byte key are worth encoding.
_PARAMETERS = zstandard.ZstdCompressionParameters.from_level(1, min_match=4)
_KEY_BYTES = 4


class Message(NamedTuple):
    """Compressed arrays sent from `sender` to `address`."""

    address: int
    kind: str
    sender: int
    content: list[bytes]

    @classmethod
    def of(
        cls, address: int, kind: str, sender: int, arrays: Iterable[np.ndarray]
    ) -> Message:
        compressor = zstandard.ZstdCompressor(compression_params=_PARAMETERS)
        return cls(
            address,
            kind,
            sender,
            [_compress_array(compressor, array) for array in arrays],
        )

    def open(self) -> list[np.ndarray]:
        """Decompress the content into int64 arrays."""
        decompressor = zstandard.ZstdDecompressor()
        return [
            _decompress_array(decompressor, compressed) for compressed in self.content
        ]


class Inbox:
    """The messages received at one address, grouped by kind and sorted by sender."""

    def __init__(self, rows: pa.RecordBatch | pa.Table) -> None:
        self._parcels = defaultdict(list)
        for message in sorted(
            rows_to_messages(rows), key=lambda message: message.sender
        ):
            self.address = message.address
            self._parcels[message.kind].append(message)

    def __getitem__(self, kind: str) -> list[Message]:
        return self._parcels[kind]

    def joined(self, kind: str, num_arrays: int) -> list[np.ndarray]:
        """Concatenate the corresponding arrays of all messages of the given kind, in sender order."""
        payloads = [message.open() for message in self[kind]] or [
            [np.empty(0, np.int64)] * num_arrays
        ]
        return [np.concatenate(parts) for parts in zip(*payloads)]


class Router:
    """Partitions rows by destination address and restores replies to the original row order."""

    def __init__(self, addresses: np.ndarray) -> None:
        self._order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        self._addresses = addresses

    def send(
        self, kind: str, sender: int, columns: Sequence[np.ndarray]
    ) -> Iterator[Message]:
        offsets = run_offsets(self._addresses[self._order])
        for start, stop in zip(offsets, offsets[1:]):
            rows = self._order[start:stop]
            yield Message.of(
                int(self._addresses[rows[0]]),
                kind,
                sender,
                (column[rows] for column in columns),
            )

    def restore(self, replies: np.ndarray) -> np.ndarray:
        """Reorder `replies`, concatenated in address order, to match the original rows."""
        if len(replies) != len(self._order):
            raise RuntimeError(
                f"{len(self._order)} questions got {len(replies)} replies"
            )
        restored = np.empty_like(replies)
        restored[self._order] = replies
        return restored


def load(messages: Iterable[Message]) -> Batches:
    """Convert messages to size-bounded record batches with the `COLUMNS` schema."""
    buffer, buffered_bytes = [], 0
    for message in messages:
        buffer.append(message)
        buffered_bytes += 100 + sum(map(len, message.content))
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_SCHEMA)


def rows_to_messages(rows: pa.RecordBatch | pa.Table) -> Iterator[Message]:
    return map(Message, *(rows[column].to_pylist() for column in Message._fields))


def _compress_array(compressor: zstandard.ZstdCompressor, array: np.ndarray) -> bytes:
    """Compress an integer array, delta-encoding it first if it is sorted.

    Unsorted 4-byte keys are left intact because they repeat; all other values are split into byte planes.
    """
    values = array.astype(np.int64, copy=False)
    is_sorted = bool((values[1:] >= values[:-1]).all())
    values = (
        np.diff(values, prepend=0) if is_sorted else np.ascontiguousarray(values)
    ).view(np.uint64)
    byte_width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    is_key_array = byte_width == _KEY_BYTES and not is_sorted
    blocks = (
        [values.astype(np.uint32)]
        if is_key_array
        else values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    stream = compressor.compressobj(len(values) * byte_width)
    encoded = [
        stream.compress(block.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for block in blocks
    ]
    return b"".join([bytes([is_sorted, byte_width]), *encoded, stream.flush()])


def _decompress_array(
    decompressor: zstandard.ZstdDecompressor, compressed: bytes
) -> np.ndarray:
    (is_sorted, byte_width), content = compressed[:2], decompressor.decompress(
        compressed[2:]
    )
    if byte_width == _KEY_BYTES and not is_sorted:
        return np.frombuffer(content, np.uint32).astype(np.int64)
    value_bytes = np.zeros((len(content) // byte_width, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(content, np.uint8).reshape(byte_width, len(value_bytes))
    ):
        value_bytes[:, byte_index] = plane
    values = value_bytes.view(np.int64).ravel()
    return np.cumsum(values) if is_sorted else values
