"""Build a globally sorted archive index by merging the sorted run of each file.

The key space is range-partitioned on sampled keys. Each run is sliced at the partition boundaries, and
one task merges each partition's slices with a loser tree, so entries are never re-sorted. Boundaries include
the timestamp and id, so a skewed URL with a third of all captures spans several consecutive partitions.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.frames import bounded_sample
from tillbook.llm.tasks import Batches, map_batches, map_groups
from tillbook.llm.words import to_strings

Item = TypeVar("Item")
SortKey = tuple[str, str, int]


class IndexEntry(NamedTuple):
    """The location of a capture's record in the archive. `timestamp` is a 14-digit UTC timestamp."""

    url_key: str
    timestamp: str
    capture_id: int | None
    digest: str
    filename: str
    offset: int
    length: int


ENTRY_ARROW_TYPE = pa.struct(
    zip(
        IndexEntry._fields,
        [pa.string()] * 2 + [pa.int64()] + [pa.string()] * 2 + [pa.int64()] * 2,
    )
)
_ENTRY_SCHEMA = "url_key string, timestamp string, capture_id long, digest string, filename string, offset long, length long"
RUN_SCHEMA = f"filename string, entries array<struct<{_ENTRY_SCHEMA}>>"

_KEY_COLUMNS = IndexEntry._fields[:3]
_NULL_ID_SENTINEL = -(1 << 63)
_SAMPLES_PER_PART = 64
_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^]]*]|[^/?#:]*)(?::(\d+))?([^?#]*)(?:\?([^#]*))?"
)


def url_key(url: str) -> str:
    """Return a SURT-style sort key: `https://www.Shop.org/a/?y=1&x=2#top` becomes `org,shop)/a?x=2&y=1`."""
    host, port, path, query = _URL.match(url.lower()).groups()
    labels = re.sub(r"^www\d*\.", "", host.strip(".")).split(".")
    authority = ",".join(reversed(labels)) + (
        "" if port in (None, "80", "443") else f":{port}"
    )
    return f"{authority}){path.rstrip('/') or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def sort_key(key: str, timestamp: str, capture_id: int | None) -> SortKey:
    """Return the index sort key: URL key, then timestamp, then capture id with nulls first."""
    return key, timestamp, _NULL_ID_SENTINEL if capture_id is None else capture_id


def merge_runs(runs: DataFrame, part_entries: int = 200_000) -> DataFrame:
    """Merge `runs`, each a sorted array of `entries`, into one row per entry, with `part` and `position`.

    Ordering by those two columns gives `sort_key` order, so each URL's captures are contiguous and
    chronological. A partition has about `part_entries` rows, or fewer if needed to use all cores. Entries
    with duplicate keys are all kept, ordered by filename. Empty input returns no rows.
    """
    spark = runs.sparkSession
    keys = runs.select(F.inline("entries")).select(*_KEY_COLUMNS)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, keys.count() // part_entries + 1
    )
    sample = sorted(
        sort_key(*row)
        for row in bounded_sample(
            keys, num_partitions * _SAMPLES_PER_PART, *_KEY_COLUMNS
        ).collect()
    )
    step = max(1, -(-len(sample) // num_partitions))
    slice_fn = partial(_slice_runs, spark.sparkContext.broadcast(sample[step::step]))
    slices = map_batches(
        runs.select("filename", "entries").dropna(),
        slice_fn,
        f"part long, {RUN_SCHEMA}",
    )
    return map_groups(
        slices, "part", _merge_slices, f"part long, position long, {_ENTRY_SCHEMA}"
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs with log2(k) comparisons per item. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost the comparison at that node. After the winner's item is
    yielded, only the path from its leaf to the root is replayed.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _extract_sort_keys(entries: pa.StructArray) -> list[SortKey]:
    ids = entries.field("capture_id").fill_null(_NULL_ID_SENTINEL).to_numpy().tolist()
    return list(
        zip(
            to_strings(entries.field("url_key")),
            to_strings(entries.field("timestamp")),
            ids,
        )
    )


def _slice_runs(cuts: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for filename, run in zip(batch["filename"], batch["entries"]):
            keys = _extract_sort_keys(run.values)
            offsets = np.array(
                [
                    0,
                    *(bisect_left(keys, boundary) for boundary in cuts.value),
                    len(keys),
                ],
                np.int32,
            )
            partition_ids = np.flatnonzero(np.diff(offsets))
            slices = pa.ListArray.from_arrays(offsets, run.values).take(partition_ids)
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "filename": pa.repeat(filename, len(partition_ids)),
                    "entries": slices,
                }
            )


def _merge_slices(slices: pa.RecordBatch) -> Batches:
    runs = slices.sort_by("filename")["entries"]
    entries = runs.flatten()
    offsets = lengths_to_offsets(runs.value_lengths().to_numpy())
    indexed_keys = [
        (*key, index) for index, key in enumerate(_extract_sort_keys(entries))
    ]
    merged = loser_tree_merge(
        [indexed_keys[start:stop] for start, stop in zip(offsets, offsets[1:])]
    )
    sorted_entries = entries.take([item[-1] for item in merged])
    order_cols = [
        pa.repeat(slices["part"][0], len(sorted_entries)),
        pa.array(np.arange(len(sorted_entries))),
    ]
    yield pa.record_batch(
        [*order_cols, *sorted_entries.flatten()],
        ["part", "position", *IndexEntry._fields],
    )
