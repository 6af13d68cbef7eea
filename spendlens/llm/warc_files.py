"""Write and read WARC 1.1 archives (ISO 28500), one file per task and one record at a time."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.llm.task_files import resolve_filesystem, get_partition_id
from spendlens.storage import files
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize, scratch_scope

# Smaller payloads are not deduplicated, because the revisit record itself would be larger.
MIN_REVISIT_BYTES = 100

RECORD_SCHEMA = """archive string, warc_type string, record_id string, concurrent_to array<string>,
    refers_to string, target_uri string, warc_headers string, http_headers string, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 4 * 1024**2
_MAX_HEADER_BYTES = 1024**2
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime | None = None
) -> int:
    """Archive ``page_id``, ``url`` and ``html`` in a new or empty directory; return the row count.

    Each page becomes a request, a response and a metadata record with its id, each in a separate
    gzip member. Payloads of at least 100 bytes are deduplicated: the page with the smallest id
    stores the payload, and the others get a revisit record that refers to it.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort last.
    Duplicate rows share record ids, so they read back as one capture. Other columns are ignored.
    Files are renamed into place once complete, and a retried task overwrites its own file.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    location = files.make_folder(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            filename = f"pages-{get_partition_id():05}.warc.gz"
            count = _write_file(location, filename, chain([first_batch], batches), date)
            yield pa.record_batch({"pages": [count]})

    with scratch_scope(spark):
        page_counts = _with_capture_ids(pages).mapInArrow(
            write_partition, "pages bigint"
        )
        return page_counts.agg(F.sum("pages")).first()[0] or 0


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files as one ``RECORD_SCHEMA`` row per record.

    HTTP messages are split into ``http_headers`` and the raw ``payload``. A truncated or corrupt
    file yields its records up to that point, followed by a record of type ``unreadable`` with the
    error message in ``warc_headers``.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            unquote(path) for batch in batches for path in batch["path"].to_pylist()
        )
        records, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_read_file, paths)):
            records.append(record)
            buffered_bytes += len(record.get("payload", b"")) + len(
                record["warc_headers"]
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS path").mapInArrow(
        read_partition, schema
    )


def _with_capture_ids(pages: DataFrame) -> DataFrame:
    """Add each page's ``capture`` id and, for revisits, the capture id that stores the payload."""
    captures = (
        pages.selectExpr("page_id", "url", "binary(nvl(html, '')) AS payload")
        .withColumn("digest", sha2("payload", 256))
        .withColumn("capture", expr("md5(to_json(struct(page_id, url, digest)))"))
        .withColumn(
            "shared", expr(f"if(length(payload) >= {MIN_REVISIT_BYTES}, digest, NULL)")
        )
    )
    originals = materialize(
        captures.groupBy("shared")
        .agg(
            expr("count(shared) AS line_count"),
            expr(
                "min(struct(page_id IS NULL AS unnamed, page_id, capture, url)) AS first"
            ),
        )
        .where("line_count > 1")
    )
    return join_lookup(captures, originals, ["shared"], originals, "left").selectExpr(
        "page_id",
        "url",
        "capture",
        "digest",
        "length(payload) AS size",
        "if(first.capture != capture, X'', payload) AS payload",
        "nullif(first.capture, capture) AS original",
        "first.url AS original_url",
    )


def _write_file(
    location: str, filename: str, batches: Iterator[pa.RecordBatch], date: str
) -> int:
    file_system, output_dir = resolve_filesystem(location)
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
    count = 0
    with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as out:
        for batch in batches:
            count += len(batch)
            for offset in range(0, len(batch), 256):
                for page in batch.slice(offset, 256).to_pylist():
                    for record in _build_page_records(page, date):
                        out.write(zlib.compress(record, 1, _GZIP_WBITS))
    file_system.move(temp_path, f"{output_dir}/{filename}")
    return count


def _build_page_records(page: dict, date: str) -> Iterator[bytes]:
    uri = _escape_uri(page["url"])
    response_id = _record_id("response", page["capture"])
    host, target = re.match(r"(?:[^:/?#]+:)?(?://([^/?#]*))?/?([^#]*)", uri).groups("")

    def serialize(
        kind: str, record_id: str, fields: str, content_type: str, block: bytes
    ) -> bytes:
        header = (
            f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {uri}\r\n{fields}Content-Type: {content_type}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n"
        )
        return header.encode() + block + b"\r\n\r\n"

    def build_concurrent_record(kind: str, content_type: str, text: str) -> bytes:
        field = f"WARC-Concurrent-To: {response_id}\r\n"
        return serialize(
            kind, _record_id(kind, page["capture"]), field, content_type, text.encode()
        )

    kind, fields = "response", f"WARC-Payload-Digest: sha256:{page['digest']}\r\n"
    if page["original"]:
        kind = "revisit"
        fields += (
            f"WARC-Profile: {_REVISIT_PROFILE}\r\n"
            f"WARC-Refers-To: {_record_id('response', page['original'])}\r\n"
            f"WARC-Refers-To-Target-URI: {_escape_uri(page['original_url'])}\r\n"
        )
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response = (
        f"{status}Content-Length: {page['size']}\r\n\r\n".encode() + page["payload"]
    )
    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    yield build_concurrent_record(
        "request", "application/http;msgtype=request", request
    )
    yield serialize(
        kind, response_id, fields, "application/http;msgtype=response", response
    )
    yield build_concurrent_record("metadata", "application/warc-fields", metadata)


def _escape_uri(url: str | None) -> str:
    """Percent-encode a URL, which also prevents header injection through line breaks."""
    return quote(url or "about:blank", _URI_PUNCTUATION)


def _record_id(kind: str, capture_id: str) -> str:
    digest = hashlib.md5(
        f"{kind} {capture_id}".encode(), usedforsecurity=False
    ).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest, version=3)}>"


def _read_file(location: str) -> Iterator[dict]:
    """Yield records, reporting corruption as a row. Storage errors raise so the task is retried."""
    file_system, path = resolve_filesystem(location)
    with file_system.open_input_stream(path, None) as raw:
        stream = io.BufferedReader(raw, _BATCH_BYTES)
        stream = gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
        try:
            while record := _read_record(stream):
                yield record | {"archive": location}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {
                "archive": location,
                "warc_type": "unreadable",
                "warc_headers": str(error),
            }


def _read_record(stream: io.BufferedIOBase) -> dict | None:
    header = _read_header(stream)
    if header is None:
        return None
    fields, concurrent_ids = {}, []
    for line in re.sub(r"\r?\n[ \t]+", " ", header).split("\n")[1:]:
        name, _, value = line.partition(":")
        fields[name := name.lower()] = value = value.strip()
        if name == "warc-concurrent-to":
            concurrent_ids.append(value)
    if (
        not fields.get("content-length", "").isdecimal()
        or "warc-record-id" not in fields
    ):
        raise ValueError("A record has no id or no length")
    block = _read_block(stream, int(fields["content-length"]))
    http_headers = None
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, *body_parts = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = raw_http_headers.decode(errors="replace")
        block = b"".join(body_parts)
    return {
        "warc_type": fields.get("warc-type"),
        "record_id": fields["warc-record-id"],
        "concurrent_to": concurrent_ids,
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "warc_headers": header,
        "http_headers": http_headers,
        "payload": block,
    }


def _read_header(stream: io.BufferedIOBase) -> str | None:
    header = b""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line not in (b"\r\n", b"\n"):
            header += line
            if len(header) > _MAX_HEADER_BYTES or not header.startswith(b"WARC/"):
                raise ValueError("There is no WARC header where a record should start")
        elif header:
            return header.decode(errors="replace")
    if header:
        raise ValueError("The file ends inside a header")
    return None


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _BATCH_BYTES)))
        if not chunks[-1]:
            raise ValueError("The file ends inside a record")
        length -= len(chunks[-1])
    return b"".join(chunks)
