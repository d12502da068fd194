"""Read and write web captures as WARC 1.1 archives, with one gzip member per record for random access.

An archive directory stores WARC files under `warc/` and a Parquet table under `runs/`, with one row of
sorted index entries per file. `capture_index.merge_runs` merges those runs into a single index. Only
files referenced by a run belong to the archive, so orphaned files from failed tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import files
from tillbook.llm.arrays import slice_by_size, run_offsets
from tillbook.llm.capture_index import (
    ENTRY_ARROW_TYPE,
    RUN_SCHEMA,
    IndexEntry,
    sort_key,
    url_key,
)
from tillbook.llm.tasks import SLICE_BYTES, Batches, map_batches, text_slices
from tillbook.llm.words import to_strings
from tillbook.operators.skew import Lookup, spread
from tillbook.scratch import checkpoint_with_metrics
from tillbook.sources.filesystem import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_HEADER_SEPARATOR = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")

# The lookup of original captures includes URLs, so check their total size before broadcasting it.
_BROADCAST_URL_BYTES = 50_000_000

# Partition reads by byte ranges of this size so that adjacent records go to the same task.
_RANGE_BYTES = 4_000_000

_RECORD = pa.schema(
    [
        ("capture_id", pa.int64()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_RECORD_COLUMNS = (
    "capture_id long, record_type string, url string, date string, "
    "payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def write_archive(
    captures: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    file_bytes: int = 1_000_000_000,
    file_records: int = 50_000,
) -> DataFrame:
    """Write `captures` (`capture_id`, `url`, `captured_at`, binary `payload`) to a new `folder`; return its index runs.

    Identical payloads of at least `least_revisit_bytes` are deduplicated: the capture with the highest
    id is written as a response record, and the rest as revisit records that reference it and store no
    payload. Output rolls over to a new file on reaching `file_bytes` or `file_records`.

    Every row produces a record, including duplicate rows. Null payloads and URLs are treated as empty,
    and null timestamps as the Unix epoch. A capture with a null id is written as a response and never
    referenced. Spaces and control characters in URLs are percent-encoded. Other columns are ignored.
    Empty input produces no WARC files.
    """
    spark = captures.sparkSession
    epoch_seconds = F.coalesce(
        F.unix_seconds(F.col("captured_at").cast("timestamp")), F.lit(0)
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    normalised = captures.select(
        F.col("capture_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit(""))).alias("url"),
        F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
    )
    write = partial(
        _write_files, f"{Folder(spark, folder).uri}/warc", file_bytes, file_records
    )
    map_batches(
        _with_originals(normalised, least_revisit_bytes), write, RUN_SCHEMA
    ).write.parquet(f"{folder}/runs")
    return spark.read.schema(RUN_SCHEMA).parquet(f"{folder}/runs")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the WARC record for each row of a full or filtered archive `index` into a new `record` column.

    The record is a struct of `capture_id`, `record_type`, `url`, `date`, `payload_bytes`,
    `payload_digest`, `refers_to` and `payload`, all parsed from the file. Revisit records have a null
    payload but report the original payload's size and digest. The job fails if a response's payload
    doesn't match its digest.
    """
    read = partial(_read_records, f"{Folder(index.sparkSession, folder).uri}/warc")
    partitioned_index = spread(index, "filename", F.expr(f"offset div {_RANGE_BYTES}"))
    schema = f"{index.schema.toDDL()}, record struct<{_RECORD_COLUMNS}>"
    return map_batches(
        partitioned_index.sortWithinPartitions("filename", "offset"), read, schema
    )


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original_id`, `original_url` and `original_date` for duplicate payloads.

    Groups by digest so the aggregation doesn't shuffle payloads.
    """
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = captures.filter(
        F.col("capture_id").isNotNull() & (F.octet_length("payload") >= min_bytes)
    )
    max_by_id = F.max(
        F.expr(
            "struct(capture_id AS original_id, url AS original_url, date AS original_date)"
        )
    )
    duplicates = (
        eligible.groupBy("content")
        .agg(max_by_id.alias("last"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    originals, metrics = checkpoint_with_metrics(
        duplicates.select("content", "last.*"),
        rows=F.count("*"),
        url_bytes=F.sum(F.octet_length("original_url")),
    )
    lookup = Lookup(originals, ["content"], metrics["rows"])
    join = (
        lookup.join
        if (metrics["url_bytes"] or 0) <= _BROADCAST_URL_BYTES
        else lookup.join_salted
    )
    return join(captures, "left").drop("content")


def _write_files(
    folder: str, file_bytes: int, file_records: int, batches: Batches
) -> Batches:
    chunks = (
        batch[rows].to_pylist()
        for batch in batches
        for rows in text_slices(batch["payload"])
    )
    captures = chain.from_iterable(chunks)
    for first_capture in captures:
        filename = files.unique_name("captures", ".warc.gz")
        entries = []
        offset = 0
        with files.create(f"{folder}/{filename}") as file:
            for capture in islice(chain([first_capture], captures), file_records):
                digest = _digest(capture["payload"])
                compressor = zlib.compressobj(1, wbits=_GZIP)
                length = file.write(
                    compressor.compress(_format_record(capture, digest))
                    + compressor.flush()
                )
                key, timestamp = url_key(_escape_url(capture["url"])), _timestamp(
                    capture["date"]
                )
                entries.append(
                    IndexEntry(
                        key,
                        timestamp,
                        capture["capture_id"],
                        digest,
                        filename,
                        offset,
                        length,
                    )
                )
                offset += length
                if offset >= file_bytes:
                    break
        entries.sort(key=lambda entry: sort_key(*entry[:3]))
        yield pa.record_batch(
            {
                "filename": [filename],
                "entries": pa.array([entries], pa.list_(ENTRY_ARROW_TYPE)),
            }
        )


def _format_record(capture: dict[str, Any], digest: str) -> bytes:
    capture_id = capture["capture_id"]
    original_id = capture["original_id"]
    is_revisit = capture_id is not None and original_id not in (None, capture_id)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(capture["payload"])
        + _HEADER_SEPARATOR
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture_id, capture["date"], digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, capture["original_date"], digest),
            "WARC-Refers-To-Target-URI": _escape_url(capture["original_url"]),
            "WARC-Refers-To-Date": capture["original_date"],
        }
    else:
        block += capture["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _HEADER_SEPARATOR + block + _HEADER_SEPARATOR


def _read_records(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        for rows in slice_by_size(batch["length"].to_numpy(), SLICE_BYTES):
            records = [
                _parse_record(zlib.decompress(member, _GZIP))
                for member in _read_gzip_members(folder, batch[rows])
            ]
            yield batch[rows].append_column(
                "record", pa.array(records, pa.struct(_RECORD))
            )


def _read_gzip_members(folder: str, index: pa.RecordBatch) -> Iterator[bytes]:
    filenames, offsets, lengths = (
        to_strings(index[column]) for column in ("filename", "offset", "length")
    )
    file_boundaries = run_offsets(
        index["filename"].dictionary_encode().indices.to_numpy()
    )
    for start, stop in zip(file_boundaries, file_boundaries[1:]):
        with files.open_mapped(f"{folder}/{filenames[start]}") as file:
            yield from map(file.read_at, lengths[start:stop], offsets[start:stop])


def _parse_record(record: bytes) -> tuple:
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return (
        _capture_id(fields["WARC-Record-ID"]),
        fields["WARC-Type"],
        fields["WARC-Target-URI"],
        fields["WARC-Date"],
        int(http_fields["Content-Length"]),
        digest,
        None if is_response else _capture_id(fields["WARC-Refers-To"]),
        payload if is_response else None,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_SEPARATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(capture_id: int | None, date: str, digest: str) -> str:
    return f"<urn:capture:{_timestamp(date)}:{digest}:{'' if capture_id is None else capture_id}>"


def _capture_id(record_id: str) -> int | None:
    raw_id = record_id.rpartition(":")[2].removesuffix(">")
    return int(raw_id) if raw_id else None


def _timestamp(date: str) -> str:
    return re.sub(r"\D", "", date)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
