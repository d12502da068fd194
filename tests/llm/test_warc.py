"""Round-trip tests for WARC archives and their index, using synthetic pages and URLs."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns, sample_rows
from tillbook.llm import jobs, warc
from tillbook.llm.capture_index import loser_tree_merge, merge_runs, url_key

NOON = datetime(2024, 3, 31, 12, tzinfo=timezone.utc)


def make_captures(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(
            rows, "capture_id long, url string, captured_at timestamp, payload binary"
        )
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, rows, archive_dir, **options):
    index_df = merge_runs(
        warc.write_archive(make_captures(spark, rows), str(archive_dir), **options)
    )
    return warc.read_records(index_df, str(archive_dir)).select("record.*")


@given(st.lists(st.lists(st.integers(0, 20))))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge([sorted(run) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_loser_tree_merge_is_stable():
    assert list(map(type, loser_tree_merge([[1.0], [], [1], [True]]))) == [
        float,
        int,
        bool,
    ]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A/?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://reader@blog.example.org:80", "org,example,blog)/"),
        ("example.org:8080/a", "org,example:8080)/a"),
        ("", ")/"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_edge_case_captures_round_trip(spark, tmp_path):
    delimiter_payload = b"\r\n\r\nWARC/1.1\r\n\xff\x00"
    large_payload = bytes(range(256)) * 20_000
    rows = [
        (-1, "http://example.org/a b\r\nWARC-Type: x", NOON, delimiter_payload),
        *[(7, "http://example.org/é", NOON, delimiter_payload)] * 2,
        (None, "http://example.org/", NOON, delimiter_payload),
        (2, None, None, None),
        (3, "", NOON, b""),
        (4, "http://example.org/large", NOON, large_payload),
    ]
    noon_iso = "2024-03-31T12:00:00Z"
    assert_rows_equal(
        round_trip(spark, rows, tmp_path / "with space"),
        [
            (
                -1,
                "revisit",
                "http://example.org/a%20b%0D%0AWARC-Type:%20x",
                noon_iso,
                16,
                digest(delimiter_payload),
                7,
                None,
            ),
            *[
                (
                    7,
                    "response",
                    "http://example.org/é",
                    noon_iso,
                    16,
                    digest(delimiter_payload),
                    None,
                    delimiter_payload,
                )
            ]
            * 2,
            (
                None,
                "response",
                "http://example.org/",
                noon_iso,
                16,
                digest(delimiter_payload),
                None,
                delimiter_payload,
            ),
            (2, "revisit", "", "1970-01-01T00:00:00Z", 0, digest(b""), 3, None),
            (3, "response", "", noon_iso, 0, digest(b""), None, b""),
            (
                4,
                "response",
                "http://example.org/large",
                noon_iso,
                len(large_payload),
                digest(large_payload),
                None,
                large_payload,
            ),
        ],
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (capture_id, "u", NOON, payload)
        for capture_id, payload in enumerate([b"ab", b"ab", b"abc", b"abc"])
    ]
    records_df = round_trip(spark, rows, tmp_path, least_revisit_bytes=3)
    assert_rows_equal(
        records_df.select("capture_id", "refers_to"),
        [(0, None), (1, None), (2, 3), (3, None)],
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).isEmpty()


def test_index_is_sorted_and_hot_url_spans_partitions(spark, tmp_path):
    rows = [
        (
            n,
            f"http://example.org/{n % 2 and n % 37}",
            NOON + timedelta(n * 7 % 5),
            b"%d" % n,
        )
        for n in range(600)
    ]
    runs_df = warc.write_archive(
        make_captures(spark, rows), str(tmp_path), file_records=25
    )
    index_entries = (
        merge_runs(runs_df, part_entries=50).orderBy("part", "position").collect()
    )
    expected = sorted(
        (url_key(url), f"{captured_at:%Y%m%d%H%M%S}", capture_id)
        for capture_id, url, captured_at, _ in rows
    )
    assert [
        (entry.url_key, entry.timestamp, entry.capture_id) for entry in index_entries
    ] == expected
    assert (
        runs_df.count() >= 24 and max(entry.position for entry in index_entries) < 100
    )


def test_writes_standard_warc_and_detects_corruption(spark, tmp_path):
    index_df = merge_runs(
        warc.write_archive(
            make_captures(spark, [(1, "http://example.org/", NOON, b"hello")]),
            str(tmp_path),
        )
    )
    [warc_file] = Path(tmp_path, "warc").iterdir()
    header, block = gzip.decompress(warc_file.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and block.endswith(
        b"\r\n\r\nhello\r\n\r\n"
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))

    length = warc_file.write_bytes(
        gzip.compress(header + b"\r\n\r\n" + block.replace(b"hello", b"jello"))
    )
    with pytest.raises(PySparkException, match="doesn't match its digest"):
        warc.read_records(
            index_df.selectExpr("filename", "offset", f"{length}L AS length"),
            str(tmp_path),
        ).collect()


def test_archive_pages_matches_reference_on_sample_data(spark, sample_dir):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in sample_rows(sample_dir, "pages")
    }
    max_id_by_payload = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = []
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    assert_rows_equal(
        [row[:5] for row in jobs.archive_pages(spark, sample_dir).collect()], expected
    )
