"""Read and write directories of ``.warc.gz`` files, deduplicating payloads as revisit records.

Spark finds duplicates, assigns files to tasks and resolves revisits; each task reads or writes its
files sequentially. Executors open the files through ``pyarrow.fs``, so the directory must be on a
filesystem that Arrow can access.
"""

import base64
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.files import Location
from sunledger.functions.joins import attach
from sunledger.llm.warc_records import (
    Record,
    encode_record,
    labelled_sha1,
    read_records,
)
from sunledger.scratch import checkpoint

FILE_BYTES = 1 << 28
BATCH_BYTES = 1 << 23
RESPONSE, REVISIT = "response", "revisit"
# The ``fault`` value for a revisit with no matching valid response.
UNRESOLVED_REVISIT = "unresolved_revisit"

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"
PLACEHOLDER_URL = "about:blank"
INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, page_id long, "
    "url string, date string, refers_to_record string, http_status int, payload_bytes long, "
    "payload_digest string, fault string, payload binary"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record per (page_id, url, html) row; return each file's name, record count and size.

    The payload is the UTF-8 html, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the smallest id is written as a response and the rest as revisits. Null
    ids sort last, and rows tied for the smallest id are all responses. A null or empty url is
    written as ``about:blank``, and spaces and control characters in a url are percent-encoded. A
    file is closed after the record that brings it to ``file_bytes``.

    Files are staged under hidden names until all tasks succeed, so retries do not duplicate records.
    """
    fs, root = FileSystem.from_uri(Location(pages_df.sparkSession, output_dir).uri)
    fs.create_dir(root)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (_encode_page(*(cell.as_py() for cell in row), date) for row in rows)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for file_index, first_member in zip(count(), members):
            name = f"pages-{partition_id:06d}-{file_index:04d}-{attempt_id}.warc.gz"
            n_records = 0
            n_bytes = 0
            with fs.open_output_stream(f"{root}/.{name}", None, BATCH_BYTES) as stream:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                if not fs.get_file_info(f"{root}/{name}").is_file:
                    fs.move(f"{root}/.{name}", f"{root}/{name}")
            yield batch

    schema = "file string, n_records long, n_bytes long"
    staged_df = checkpoint(
        _with_revisit_targets(pages_df, min_revisit_bytes).mapInArrow(
            write_partition, schema
        )
    )
    return checkpoint(staged_df.mapInArrow(commit_files, schema))


def read_archives(
    spark: SparkSession,
    input_dir: str,
    with_payloads: bool = True,
    pattern: str = "*.warc.gz",
) -> DataFrame:
    """Read the archives directly under ``input_dir`` as one row per record, verifying all digests.

    ``file``, ``offset`` and ``length`` locate the record's gzip member. ``payload_digest`` is the
    payload's base32 SHA-1; for a revisit, which has no payload, it is the declared digest. Corrupt
    data does not fail the task: it yields a row with a ``fault``, and later records are still read.
    """
    fs, root = FileSystem.from_uri(Location(spark, input_dir).uri)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{name}") as file:
                for records in _batch_records(read_records(file, with_payloads)):
                    yield pa.RecordBatch.from_pylist(
                        [_record_to_row(name, r) for r in records], schema
                    )

    # Spark assigns files to tasks by size and does not open them when only the name is selected.
    files_df = spark.read.load(input_dir, "binaryFile", pathGlobFilter=pattern)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return files_df.select(name.alias("file")).mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Populate each revisit with its response's payload, size and page id (as ``refers_to``).

    The response must have no fault and match the revisit's declared digest. It is looked up by the
    referenced record id or, if there is no reference, by the smallest page id with that digest.
    Unmatched revisits get the fault ``UNRESOLVED_REVISIT``. Only revisits and their responses are
    joined, and a response with many revisits is spread over several tasks to limit skew.
    """
    records_df = checkpoint(records_df)
    is_revisit = F.col("record_type").eqNullSafe(REVISIT) & F.col("fault").isNull()
    revisits_df = (
        records_df.where(is_revisit)
        .withColumn("wanted", F.coalesce("refers_to_record", F.lit("")))
        .drop("payload_bytes", "payload")
    )
    responses_df = records_df.where(
        (F.col("record_type") == RESPONSE) & F.col("fault").isNull()
    )
    original = F.struct(
        F.isnull("page_id").alias("no_id"), "page_id", "payload_bytes", "payload"
    )
    originals_df = checkpoint(
        responses_df.join(
            revisits_df.select("payload_digest").distinct(),
            "payload_digest",
            "left_semi",
        )
        .withColumn("wanted", F.explode(F.array("record_id", F.lit(""))))
        .groupBy("payload_digest", "wanted")
        .agg(F.min(original).alias("original"))
    )
    resolved_df = attach(
        revisits_df, originals_df, ["payload_digest", "wanted"], "left", "offset"
    )
    resolved_cols = {
        "payload_bytes": F.col("original.payload_bytes"),
        "payload": F.col("original.payload"),
        "fault": F.when(F.col("original").isNull(), UNRESOLVED_REVISIT),
        "refers_to": F.col("original.page_id"),
    }
    resolved_df = resolved_df.withColumns(resolved_cols).select(
        *records_df.columns, "refers_to"
    )
    return resolved_df.unionByName(
        records_df.where(~is_revisit), allowMissingColumns=True
    )


def _with_revisit_targets(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return page_id, url, payload, its ``content`` hash and, for revisits, the ``original`` id and url.

    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicate_groups_df = checkpoint(
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(_when_has_page_id(F.struct("page_id", "url"))).alias("original"),
            F.count("*"),
        )
        .where("`count(1)` > 1")
        .select("content", "original")
    )
    if duplicate_groups_df.isEmpty():
        return hashed_df.withColumn(
            "original",
            F.lit(None).cast(duplicate_groups_df.schema["original"].dataType),
        )
    is_duplicate = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return attach(
        hashed_df, duplicate_groups_df, ["content"], "left", "page_id"
    ).select(
        *hashed_df.columns, F.when(is_duplicate, F.col("original")).alias("original")
    )


def _when_has_page_id(value: Column) -> Column:
    return F.when(F.col("page_id").isNotNull(), value)


def _target(url: str | None) -> str:
    return INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )


def _record_id(
    page_id: int | None, url: str | None, content_hash: bytes, date: str
) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {content_hash.hex()} {url}').urn}>"


def _encode_page(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content_hash: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, content_hash, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": labelled_sha1(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_FIELD] = str(page_id)
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], content_hash, date
            ),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        headers, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += (
            1024 + len(record.payload or b"") + sum(map(len, record.headers.values()))
        )
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    yield batch


def _record_to_row(file_name: str, record: Record) -> dict:
    get_header = record.headers.get
    page_id = get_header(PAGE_ID_FIELD.lower(), "")
    is_valid_id = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    if get_header("warc-type") == REVISIT:
        digest = get_header("warc-payload-digest", "").partition(":")[2].upper() or None
    else:
        digest = record.payload_sha1 and base64.b32encode(record.payload_sha1).decode()
    return {
        "file": file_name,
        "offset": record.offset,
        "length": record.length,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "page_id": int(page_id) if is_valid_id else None,
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "http_status": record.http_status,
        "payload_bytes": record.payload_bytes,
        "payload_digest": digest,
        "fault": record.fault,
        "payload": record.payload,
    }
