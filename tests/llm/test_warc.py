"""Tests for WARC reading, writing and recovery. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import re
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from leadloom.llm import queries
from leadloom.llm.warc import read_warc, resolve_revisits, write_warc
from leadloom.llm.warc_records import format_record
from leadloom.llm.warc_salvage import recover_records
from tests import plain
from tests.llm import corpus

PAGE_SCHEMA = "page_id bigint, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

COPIED = corpus.generate_text(1, 400)
JUST_ENOUGH = "é" * 500
TOO_SMALL = "x" * 999
FAKE_RECORD_TEXT = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\x1f\x8b\x08"
)

PAGES = [
    *((n, f"http://copies.test/{n}", COPIED) for n in range(100, 160)),
    *((n, "http://edge.test/", JUST_ENOUGH) for n in (1, 2, 2, None)),
    *((n, "http://small.test/", TOO_SMALL) for n in (3, 4)),
    *[(None, None, corpus.generate_text(2, 400))] * 2,
    (5, None, None),
    (6, "", ""),
    (
        -(2**63),
        "http://odd.test/é a\r\nPage-ID: 9",
        corpus.EDGE_CASE_TEXT + FAKE_RECORD_TEXT,
    ),
    (2**63 - 1, "http://long.test/", corpus.LONG),
]


def build_expected_index(pages):
    """Yield the expected ``INDEX_COLUMNS`` values for each page's record."""
    for page_id, _, html in pages:
        payload = (html or "").encode()
        ids = [
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        ]
        refers_to = (
            max(ids) if ids and len(payload) >= 1000 and max(ids) != page_id else None
        )
        record_type = "response" if refers_to is None else "revisit"
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), record_type, refers_to


def record(page_id, html=None):
    page = {"page_id": page_id, "url": f"http://a.test/{page_id}"}
    payload = (html or corpus.generate_text(page_id, 40)).encode()
    return format_record(page, None, payload, "2026-01-01T00:00:00Z")


def summarize_salvage(data):
    return [
        segment.problem or segment.record.page_id for segment in recover_records(data)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = corpus.with_extra_columns(
        plain.create_df(spark, PAGES, PAGE_SCHEMA)
    ).withColumn("payload", lit(1))
    output_dir = tmp_path / "crawl [1]"
    write_warc(
        pages,
        str(output_dir),
        captured=datetime(2026, 1, 2, tzinfo=UTC),
        archive_bytes=4_000,
    )
    records, gaps = read_warc(spark, str(output_dir))
    rows = resolve_revisits(records).collect()
    assert gaps.isEmpty()
    assert corpus.to_multiset(rows, *INDEX_COLUMNS) == Counter(
        build_expected_index(PAGES)
    )
    restored = Counter((row.page_id, bytes(row.payload).decode()) for row in rows)
    assert restored == Counter((page_id, html or "") for page_id, _, html in PAGES)
    assert {"about:blank", "http://odd.test/é%20a%0D%0APage-ID:%209"} < {
        row.url for row in rows
    }
    assert {row.date for row in rows} == {"2026-01-02T00:00:00Z"}
    archives = [
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    ]
    assert len(archives) > 5 and b"".join(archives).count(COPIED.encode()) == 1


def test_writes_and_reads_multi_megabyte_page(spark, tmp_path):
    pages = spark.range(1).selectExpr(
        "id page_id", "'http://a.test' url", "repeat('ab', 9e6) html"
    )
    write_warc(pages, str(tmp_path / "big"))
    records, gaps = read_warc(spark, str(tmp_path / "big"), payloads=False)
    digest = hashlib.sha1(b"ab" * 9_000_000).hexdigest()
    assert plain.rows(records, *INDEX_COLUMNS) == [
        (0, 18_000_000, digest, "response", None)
    ]
    assert gaps.isEmpty()


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 900), st.binary(max_size=40))
def test_recovers_all_records_outside_corrupted_range(
    compressed, offset_fraction, n_deleted, junk
):
    encoded_records = [
        gzip.compress(record(n), mtime=0) if compressed else record(n) for n in range(6)
    ]
    data = b"".join(encoded_records)
    offset = int(offset_fraction * len(data))
    damaged = data[:offset] + junk + data[offset + n_deleted :]
    segments = list(recover_records(damaged))

    bounds = pairwise(accumulate(map(len, encoded_records), initial=0))
    intact_ids = {
        n
        for n, (start, end) in enumerate(bounds)
        if end <= offset or start >= offset + n_deleted
    }
    payloads = {
        segment.record.payload.decode() for segment in segments if segment.record
    }
    assert {corpus.generate_text(n, 40) for n in intact_ids} <= payloads
    assert payloads <= {corpus.generate_text(n, 40) for n in range(6)}
    assert [0, *(segment.end for segment in segments)] == [
        *(segment.start for segment in segments),
        len(damaged),
    ]
    assert not any(a.problem and b.problem for a, b in pairwise(segments))


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"\0" * 50, "no member or version line"),
        (record(2).replace(b"WARC-Date: ", b"WARC-Date\0"), "no valid header"),
        (record(2).replace(b"WARC-Date", b"WARC-Data"), "mandatory field missing"),
        (
            record(2).replace(b"Content-Length: ", b"Content-Length: 9", 1),
            "record cut short",
        ),
        (record(2)[:-30], "wrong content length"),
        (
            record(2, "abc" + FAKE_RECORD_TEXT).replace(b"abc", b"abd", 1),
            "wrong block digest",
        ),
        (
            record(2).replace(b"Block-Digest: sha1:", b"Block-Digest: sha1:?"),
            "unreadable digest",
        ),
        (gzip.compress(record(2))[:-8] + bytes(8), "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_validation_failure_and_resumes_at_next_record(damaged, problem):
    assert summarize_salvage(record(1) + damaged + gzip.compress(record(3))) == [
        1,
        problem,
        3,
    ]


def test_handles_multi_record_empty_and_truncated_gzip_members():
    multi_record_member = gzip.compress(record(1) + b"junk" + record(2))
    data = multi_record_member + gzip.compress(b"") + gzip.compress(record(3))[:-20]
    assert summarize_salvage(data) == [
        1,
        "no member or version line",
        2,
        "gzip member cut short",
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.floats(0, 1), st.integers(0, 900), st.binary(max_size=40), st.integers(1, 700)
)
def test_recovery_is_independent_of_block_size(
    offset_fraction, n_deleted, junk, block_bytes
):
    multi_record_member = gzip.compress(record(3) + record(4) + record(5), mtime=0)
    data = (
        record(1)
        + gzip.compress(record(2), mtime=0)
        + multi_record_member
        + record(6, FAKE_RECORD_TEXT)
    )
    offset = int(offset_fraction * len(data))
    damaged = data[:offset] + junk + data[offset + n_deleted :]
    blocks = (
        damaged[start : start + block_bytes]
        for start in range(0, len(damaged) + 1, block_bytes)
    )
    assert list(recover_records(blocks)) == list(recover_records(damaged))


@settings(deadline=None, max_examples=100)
@given(st.floats(0.01, 0.999), st.sampled_from([0, 6]))
def test_single_member_archive_recovers_records_before_truncation(
    offset_fraction, compression_level
):
    archive = gzip.compress(
        b"".join(map(record, range(60))), compression_level, mtime=0
    )
    data = archive[: int(offset_fraction * len(archive))]
    n_record_starts = zlib.decompressobj(31).decompress(data).count(b"WARC/1.1\r\n")
    segments = list(recover_records(data))
    recovered_ids = [segment.record.page_id for segment in segments if segment.record]
    assert (
        recovered_ids == list(range(len(recovered_ids)))
        and len(recovered_ids) >= n_record_starts - 1
    )
    assert "gzip member cut short" in [segment.problem for segment in segments]
    bounds = list(dict.fromkeys(segment[:2] for segment in segments))
    assert [0, *(end for _, end in bounds)] == [
        *(start for start, _ in bounds),
        len(data),
    ]


def test_gzip_checksum_mismatch_keeps_only_digest_verified_records():
    record_without_digest = re.sub(rb"WARC-Block-Digest: .*\n", b"", record(2))
    member = gzip.compress(record(1) + record_without_digest + record(3) + record(4))
    assert summarize_salvage(member) == [1, 2, 3, 4]
    damaged = member[:-8] + bytes(8) + record(5)
    assert summarize_salvage(damaged) == [
        1,
        "no block digest",
        3,
        "corrupt gzip member",
        5,
    ]


def test_memory_is_bounded_for_large_archives_and_gzip_bombs():
    gzip_bomb = gzip.compress(record(1) + bytes(200 << 20) + record(2), 1)
    blocks = [gzip_bomb, *[record(3, "x" * (1 << 20))] * 100]
    tracemalloc.start()
    actual = summarize_salvage(blocks)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [1, "no member or version line", 2, *[3] * 100]
    assert peak < 20 << 20


def test_parses_third_party_record():
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020\r\n"
        b"X-Note: two\r\n\tlines\r\nContent-Length: 5\r\nWARC-Block-Digest: sha256:"
    )
    digest = hashlib.sha256(b"hello").hexdigest().encode()
    (segment,) = recover_records(header + digest + b"\r\n\r\nhello\r\n\r\n")
    assert (segment.record.record_type, segment.record.payload) == (
        "resource",
        b"hello",
    )


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_gaps_are_reported_per_file_and_orphaned_revisit_has_null_payload(
    spark, tmp_path, block_bytes
):
    pages = plain.create_df(
        spark, [(1, "a", COPIED), (2, "b", COPIED), (3, "c", "kept")], PAGE_SCHEMA
    )
    write_warc(pages.coalesce(1), str(tmp_path / "sound"))
    (data,) = (file.read_bytes() for file in tmp_path.glob("sound/*.warc.gz"))
    (response,) = (
        segment for segment in recover_records(data) if segment.record.page_id == 2
    )
    damaged_dir = tmp_path / "damaged"
    damaged_dir.mkdir()
    (damaged_dir / "a.warc.gz").write_bytes(
        data[: response.end - 8] + bytes(8) + data[response.end :]
    )
    (damaged_dir / "b.warc").write_bytes(record(4, "plain"))
    (damaged_dir / "c.warc").write_bytes(b"")

    records, gaps = read_warc(spark, str(damaged_dir), block_bytes=block_bytes)
    expected = [
        (
            f"file:{damaged_dir}/a.warc.gz",
            response.start,
            response.end,
            "corrupt gzip member",
        )
    ]
    assert plain.rows(gaps) == expected
    restored = plain.rows(resolve_revisits(records), "page_id", "payload")
    assert restored == [(1, None), (3, b"kept"), (4, b"plain")]


def test_empty_input(spark, tmp_path):
    write_warc(plain.create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    records, gaps = read_warc(spark, str(tmp_path / "none"))
    assert (
        resolve_revisits(records).select(*INDEX_COLUMNS).collect()
        == gaps.collect()
        == []
    )


def test_query_lists_every_page(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/pages.parquet")
    pages = [tuple(row.values()) for row in table.to_pylist()]
    assert plain.rows(queries.archived_pages(spark, sample_dir)) == sorted(
        build_expected_index(pages)
    )
