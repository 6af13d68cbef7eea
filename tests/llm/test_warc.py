import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from spendlens.llm.captures import assemble_captures, list_pages
from spendlens.llm.queries import archived_pages
from spendlens.llm.warc_files import read_archives, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, read_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def expected_inventory(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(
        set(pages), key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields)
        )
    return rows


def record(
    warc_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    """Build a synthetic WARC record as a third-party crawler might write it."""
    headers = [
        f"warc-type: {warc_type}",
        f"WARC-Record-ID:\r\n {record_id}",
        f"Content-Length: {len(block)}",
    ]
    headers += [
        f"WARC-Concurrent-To: {concurrent_id}" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path, nothing_is_small):
    # Synthetic payload that mimics WARC record framing.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    pages = [
        (n, f"https://example.org/é {n}?q=1", html)
        for n, html in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    pages += [
        (100 + n, None, html)
        for n, html in enumerate(["é" * 50, "a" * 99, warc_like_html] * 2)
    ]
    pages += [
        (-5, "x\r\nWARC-Type: request", warc_like_html),
        (None, "", warc_like_html),
    ]
    pages += [(200, "http://example.org", "y" * 5_000_000)] * 2
    folder = str(tmp_path / "a folder%20name")
    assert write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)), folder
    ) == len(pages)
    inventory = list_pages(read_archives(spark, folder)).collect()
    assert_same_rows([tuple(row[:5]) for row in inventory], expected_inventory(pages))
    request_lines = {row.page_id: row.request_line for row in inventory}
    assert (
        request_lines[1] == "GET /%C3%A9%201?q=1 HTTP/1.1"
        and request_lines[200] == "GET / HTTP/1.1"
    )


def test_writes_one_gzip_member_per_record_and_omits_revisit_payload(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "http://example.org", "z" * 100) for n in (1, 2)], PAGES_SCHEMA
    )
    write_archives(
        pages_df.coalesce(1), str(tmp_path), datetime(2024, 5, 6, tzinfo=UTC)
    )
    (data,), members = [path.read_bytes() for path in tmp_path.iterdir()], []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert all(
        m.startswith(b"WARC/1.1") and b"Date: 2024-05-06T00:00:00Z" in m
        for m in members
    )
    assert [b"z" * 100 in member for member in members] == [False, True, *[False] * 4]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_joins_concurrent_records_regardless_of_reference_direction(spark, tmp_path):
    responses = [record("response", "a"), record("response", "b", "b?")]
    responses += [record("revisit", "c", "c?"), record("warcinfo", "i")]
    related_records = [
        record("request", "a?", "a"),
        record("request", "b?"),
        record("request", "c?", "c"),
    ]
    related_records += [
        record("metadata", "a!", "a?"),
        record("metadata", "b!", "b?", "b"),
    ]
    related_records += [record("metadata", "a!!", "a"), record("request", "d?", "d")]
    (tmp_path / "one.warc").write_bytes(
        b"".join(responses * 2 + [record("response", "e", "a")])
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(related_records * 2)))
    captures_df = assemble_captures(read_archives(spark, str(tmp_path))).selectExpr(
        "capture_id",
        "response.warc_type",
        "array_join(requests.record_id, ' ')",
        "array_join(metadata.record_id, ' ')",
    )
    expected = [("a", "response", "a?", "a! a!!"), ("b", "response", "b?", "b!")]
    expected += [
        ("c", "revisit", "c?", ""),
        ("d", None, "d?", ""),
        ("e", "response", "", ""),
    ]
    assert_same_rows(captures_df, expected)


def test_splits_oversized_capture_across_rows(spark, tmp_path):
    metadata_records = [record("metadata", f"note {n}", "a") for n in range(500)]
    (tmp_path / "crowd.warc").write_bytes(
        b"".join([*metadata_records, record("response", "a")])
    )
    rows = assemble_captures(
        read_archives(spark, str(tmp_path)), max_records=50
    ).collect()
    assert [row.part for row in rows if row.response] == [0]
    assert (
        sum(len(row.metadata) for row in rows)
        == 500
        > 5 * max(len(r.metadata) for r in rows)
    )


def test_recovers_complete_records_from_corrupt_files(spark, tmp_path):
    # Synthetic archives, deliberately corrupted for this test.
    first_record = record("resource", "a", block=b"text")
    second_record = record("resource", "b", block=bytes(99))
    (tmp_path / "cut.warc").write_bytes(first_record + second_record[:-50])
    (tmp_path / "junk.warc").write_bytes(first_record + b"<html>")
    (tmp_path / "huge.warc").write_bytes(
        first_record + second_record.replace(b": 99", b": 99999999999999")
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first_record) + gzip.compress(second_record)[:30]
    )
    records_df = read_archives(spark, str(tmp_path)).select("warc_type", "payload")
    assert_same_rows(records_df, [("resource", b"text"), ("unreadable", None)] * 4)


def test_sample_pages_round_trip(spark):
    pages = [tuple(row.values()) for row in read_rows(data_dir("sf0.01"), "pages")]
    inventory_df = archived_pages(spark, data_dir("sf0.01"))
    assert_same_rows(
        inventory_df.select(inventory_df.columns[:5]), expected_inventory(pages)
    )
