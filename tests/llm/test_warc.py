"""Tests for WARC archives: round trips, independent byte-level parsing and injected corruption."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sunledger.llm import queries, warc, warc_records
from sunledger.llm.warc_records import encode_record, labelled_sha1, read_records
from tests.frames import make_df
from tests.llm.corpora import collect_multiset

SCHEMA = "page_id bigint, url string, html string"
# A page with an embedded WARC record. Only Content-Length distinguishes it from a real record.
HTML_WITH_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
LONG_HTML = "".join(random.Random(0).choices("<>abc ä🌞\n", k=1_500_000))
PAGES = [
    (5, "https://example.org/b", "<p>same</p>"),
    (3, "https://example.org/a", "<p>same</p>"),
    (3, "https://example.org/a", "<p>same</p>"),
    (None, "https://example.org/c", "<p>same</p>"),
    (3, "https://example.org/other", "<p>Same</p>"),
    (None, None, "no id"),
    (None, None, "no id"),
    (7, None, None),
    (-8, "", ""),
    (9, "https://example.org/ä b\r\nWARC-Type: revisit", HTML_WITH_WARC_HEADER),
    (2**63 - 1, "https://example.org/long", LONG_HTML),
    (11, "https://example.org/long?again", LONG_HTML),
    *((100 + n, f"https://example.org/{n}", f"<p>{n % 3 or n}</p>") for n in range(60)),
]


def make_pages_df(spark, rows=PAGES):
    extra_columns = dict.fromkeys(
        ["payload", "content", "original", "file", "a.b"], F.lit("extra")
    )
    return make_df(spark, SCHEMA, rows).repartition(3).withColumns(extra_columns)


def compute_expected_report(rows, min_bytes: int = 0) -> Counter:
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        original_id = (
            min(matching_ids, default=None) if len(payload) >= min_bytes else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected[page_id, len(payload), digest, *type_and_ref, None] += 1
    return expected


REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "fault",
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives") / "a crawl"
    captured_at = datetime(2025, 3, 30, 2, 30, tzinfo=UTC)
    warc.write_archives(
        make_pages_df(spark), str(archive_dir), captured_at=captured_at, file_bytes=4000
    )
    return archive_dir


def test_round_trip_preserves_all_pages(any_spark, archives):
    records = warc.resolve_revisits(warc.read_archives(any_spark, str(archives)))
    assert collect_multiset(records, *REPORT_COLUMNS) == compute_expected_report(PAGES)
    actual = Counter(
        (row.page_id, bytes(row.payload).decode()) for row in records.collect()
    )
    assert actual == Counter((page_id, html or "") for page_id, _, html in PAGES)


def test_each_record_is_a_separate_gzip_member(spark, archives):
    records = warc.read_archives(spark, str(archives), with_payloads=False).collect()
    files = {file.name: file.read_bytes() for file in archives.iterdir()}
    assert len(files) > 3 and sum(map(len, files.values())) == sum(
        row.length for row in records
    )
    for row in records:
        decompressed = gzip.decompress(
            files[row.file][row.offset : row.offset + row.length]
        )
        header, _, rest = decompressed.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-03-30T02:30:00Z")
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert row.record_type == "response" or len(rest) < 100
    urls = {row.page_id: row.url for row in records}
    assert urls[9] == "https://example.org/ä%20b%0D%0AWARC-Type:%20revisit"
    assert urls[7] == urls[-8] == "about:blank"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(cramped_spark, tmp_path):
    write_summary = warc.write_archives(
        make_pages_df(cramped_spark), str(tmp_path), min_revisit_bytes=11
    )
    records = warc.resolve_revisits(warc.read_archives(cramped_spark, str(tmp_path)))
    assert collect_multiset(records, *REPORT_COLUMNS) == compute_expected_report(
        PAGES, min_bytes=11
    )
    assert write_summary.agg(F.sum("n_records")).first()[0] == len(PAGES)


def test_sample_report_matches_reference(spark, sample_dir):
    rows = list(map(tuple, spark.read.parquet(f"{sample_dir}/pages.parquet").collect()))
    assert collect_multiset(
        queries.archived_pages(spark, sample_dir), *REPORT_COLUMNS
    ) == compute_expected_report(rows)


def test_empty_input_returns_no_records(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def resource(body: bytes, **fields: str) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_sha1(body)}
    return encode_record(
        headers | {k.replace("_", "-"): v for k, v in fields.items()}, body
    )


def test_revisits_require_valid_response_and_temp_files_are_ignored(spark, tmp_path):
    def make_revisit(body: bytes, page_id: int, **fields: str) -> bytes:
        headers = {
            "WARC_Payload_Digest": labelled_sha1(body),
            "WARC_Page_ID": str(page_id),
        }
        return resource(b"", WARC_Type="revisit", **headers, **fields)

    response = resource(
        b"kept", WARC_Type="response", WARC_Page_ID="1", WARC_Record_ID="<one>"
    )
    revisits = (
        make_revisit(b"kept", 2)
        + make_revisit(b"lost", 3)
        + make_revisit(b"kept", 4, WARC_Refers_To="<x>")
    )
    (tmp_path / "a+b c.warc.gz").write_bytes(response + revisits)
    (tmp_path / ".unfinished.warc.gz").write_bytes(response)
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert sorted(
        collect_multiset(
            records, "page_id", "payload_bytes", "refers_to", "fault"
        ).elements()
    ) == [
        (1, 4, None, None),
        (2, 4, 1, None),
        (3, None, None, warc.UNRESOLVED_REVISIT),
        (4, None, None, warc.UNRESOLVED_REVISIT),
    ]


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


MIDDLE_RECORD = resource(b"middle")
CORRUPTION_CASES = [
    (MIDDLE_RECORD[:-6] + b"\0\0" + MIDDLE_RECORD[-4:], "bad_gzip"),
    (b"not gzip \x1f\x8b\x08 at all" * 2000, "bad_gzip"),
    (replace_in_gzip_member(MIDDLE_RECORD, b"WARC/1.1", b"HTTP/1.1"), "bad_header"),
    (replace_in_gzip_member(MIDDLE_RECORD, b"Length: 6", b"Length: six"), "bad_header"),
    (replace_in_gzip_member(MIDDLE_RECORD, b"Length: 6", b"Length: 5"), "bad_length"),
    (
        replace_in_gzip_member(MIDDLE_RECORD, b"Length: 6", b"Length: 600000000000"),
        "bad_length",
    ),
    (replace_in_gzip_member(MIDDLE_RECORD, b"middle", b"muddle"), "bad_block_digest"),
    (
        resource(b"middle", WARC_Payload_Digest=labelled_sha1(b"other")),
        "bad_payload_digest",
    ),
    (resource(b"middle", WARC_Payload_Digest="unheard-of:AAAA"), "bad_payload_digest"),
]


@pytest.mark.parametrize(
    ("damaged", "fault"), CORRUPTION_CASES, ids=[fault for _, fault in CORRUPTION_CASES]
)
def test_corruption_affects_only_one_record(damaged, fault):
    first = resource(b"first")
    last = resource(b"last")
    records = list(read_records(io.BytesIO(first + damaged + last)))
    assert [record.fault for record in records] == [None, fault, None]
    assert [record.length for record in records] == [
        len(first),
        len(damaged),
        len(last),
    ]
    assert records[-1].payload == b"last"


def test_truncation_at_any_offset_preserves_adjacent_records():
    first = resource(b"first")
    for offset in range(1, len(MIDDLE_RECORD)):
        records = list(read_records(io.BytesIO(first + MIDDLE_RECORD[:offset])))
        assert [record.fault for record in records] == [None, "truncated"]
        records = list(read_records(io.BytesIO(first + MIDDLE_RECORD[:offset] + first)))
        assert [record.fault is None for record in records] == [True, False, True]


@pytest.mark.parametrize("piece", [1, 7, 300])
def test_records_can_span_buffer_boundaries(monkeypatch, piece):
    for name in ("READ_BYTES", "FEED_BYTES", "INFLATE_BYTES"):
        monkeypatch.setattr(warc_records, name, piece)
    bodies = [random.Random(n).randbytes(n * 37) + b"x" * n * 50 for n in range(8)]
    records = list(read_records(io.BytesIO(b"".join(map(resource, bodies)))))
    assert [(record.payload, record.fault) for record in records] == [
        (b, None) for b in bodies
    ]


def test_reads_third_party_archives():
    block = b"HTTP/1.0 404 Not Found\r\nServer: x\r\n\r\ngone"
    raw_record = (
        b"WARC/1.0\r\nwarc-type:response\r\nNote: two\r\n\tlines\r\nNote: again\r\n"
        b"Content-Type: application/http;msgtype=response\r\n"
        b"WARC-Block-Digest: SHA-256:%s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
    ) % (hashlib.sha256(block).hexdigest().encode(), len(block), block)
    records = list(
        read_records(io.BytesIO(gzip.compress(raw_record * 2) + gzip.compress(b"")))
    )
    actual = [(r.http_status, r.payload, r.headers["note"], r.fault) for r in records]
    assert actual == [(404, b"gone", "two lines, again", None)] * 2


def test_large_record_is_verified_with_bounded_memory():
    file = io.BytesIO(resource(bytes(50_000_000)))
    tracemalloc.start()
    (record,) = read_records(file, keep_payloads=False)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record.payload_bytes, record.fault) == (
        50_000_000,
        None,
    ) and peak < 5_000_000
