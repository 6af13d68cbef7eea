"""Tests for reading individual export files. All files, including corrupt ones, are synthetic."""

import csv
import random
from datetime import date

import pytest

from spendlens.functions.formatting import format_extra
from spendlens.jobs.ingest import store_downloads
from spendlens.schema import FIELDS
from spendlens.sources.exports import summarize_files, read_exports, read_folder
from spendlens.storage.table import Table
from tests import files, plain
from tests.files import HEADER
from tests.odd_inputs import FIXED_TIMESTAMP
from tests.support import assert_same_rows, make_df, collect_tuples

RECORD = ["01.08.2021", "Höfn", ' "Þor" c\\o\nhf. ', "Leiga, skálar", "0070", "12.5"]
TYPED_RECORD = (date(2021, 8, 1), *RECORD[1:5], 12.5)
ROWS = [HEADER, RECORD, RECORD]
JSON_LINE = files.json_lines([HEADER, RECORD])


def read(spark, contents: dict[str, bytes]):
    rows = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    return read_exports(make_df(spark, "raw_files", rows))


def lines(parsed_df) -> list[tuple]:
    return collect_tuples(parsed_df.orderBy("file_name", "line_no").select(*FIELDS))


def test_all_formats_parse_to_same_lines(spark, tmp_path):
    cells = [44409.75, *RECORD[1:5], ("", "<f>25/2</f><v>12.5</v>")]
    timestamp_cells = [('t="d"', "<v>2021-08-01T23:00:00Z</v>"), *cells[1:]]
    epoch_1904_sheet = [HEADER, [42947, *cells[1:]], RECORD]
    contents = {
        "a.csv": files.delimited(ROWS, ";", "utf-8-sig", "\r\n"),
        "b.TSV": files.delimited(ROWS, "\t", "utf-16-be"),
        "c.dat": files.delimited([row[::-1] for row in ROWS], "|", "latin-1"),
        "d.txt": files.delimited(ROWS, ",", "utf-16", quoting=csv.QUOTE_ALL),
        "e.json": files.json_array(ROWS, indent=2),
        "f.json": files.json_lines(ROWS),
        "g.xlsx": files.workbook(
            [["cover"]], [[], HEADER, cells, [], timestamp_cells], active=1
        ),
        "h.xlsx": files.workbook(epoch_1904_sheet, from_1904=True, shared=True),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert lines(read_exports(read_folder(spark, str(tmp_path)))) == [TYPED_RECORD] * 16


def test_files_without_lines_report_status(spark):
    no_buyer = [[row[0], *row[2:]] for row in ROWS]
    upper_case = [[name.upper() for name in HEADER], RECORD]
    cases = {
        "unfinished.download": (files.delimited(ROWS), "skipped"),
        "page.csv": (b"\r\n <HTML>a,b\n1,2", "html"),
        "header.csv": (files.delimited([HEADER]), "empty"),
        "open_header.csv": (b'a,"b\n1,2\n', "empty"),
        "nothing.csv": (b"", "empty"),
        "list.json": (b" [ ] ", "empty"),
        "blank.json": (b"\n", "empty"),
        "sheet.xlsx": (files.workbook([]), "empty"),
        "no_buyer.csv": (files.delimited(no_buyer), "missing_columns"),
        "upper.csv": (files.delimited(upper_case), "missing_columns"),
        "keyless.json": (b"{}", "missing_columns"),
        "nothing.xlsx": (b"", "unreadable"),
        "cut.xlsx": (files.workbook(ROWS)[:-9], "unreadable"),
        "other.xlsx": (files.archive({"a.csv": "x"}), "unreadable"),
    }
    malformed_json = [
        JSON_LINE + b"\n" + JSON_LINE[:-1],
        JSON_LINE + JSON_LINE,
        JSON_LINE + b"," + JSON_LINE,
        JSON_LINE + b"],[" + JSON_LINE,
        JSON_LINE + b"\n" + JSON_LINE.replace(b"{", b"{\n"),
        b"[%s] trailing" % JSON_LINE,
        b"[%s],[%s]" % (JSON_LINE, JSON_LINE),
        b"[%s]]" % JSON_LINE,
        b"[%s],null]" % JSON_LINE,
        b"[%s,null]" % JSON_LINE,
        b"[%s,7]" % JSON_LINE,
        b"{'Kaupandi': 1}",
        b'{"a": "\xff"}',
        b"null",
        b"]",
    ]
    cases |= {
        f"{n}.json": (content, "unreadable") for n, content in enumerate(malformed_json)
    }
    result = read(spark, {name: content for name, (content, _) in cases.items()})
    assert dict(collect_tuples(result.select("file_name", "status"))) == {
        name: status for name, (_, status) in cases.items()
    }


def mutate(rng: random.Random, content: bytes, tokens: list[bytes]) -> bytes:
    for _ in range(rng.randint(1, 3)):
        offset = rng.randrange(len(content) + 1)
        content = (
            content[:offset]
            + rng.choice(tokens)
            + content[offset + rng.choice([0, 0, 1, 3]) :]
        )
    return content


@pytest.mark.parametrize(
    "suffix, start, bodies, pieces",
    [
        (
            "csv",
            files.delimited([HEADER], ";"),
            [b';a;"b;""";;"\n";1\r\n' * 3, b';;;;;\n\n"";;;;;""'],
            [b"", b'"', b'""', b";", b",", b"\r", b"\n", b"\r\n", b" ", b"\\"],
        ),
        (
            "json",
            b"",
            [b'[{"a":1},{}]', b'{"a":"}"}\n{}\n{"b":[]}', b'{\n"a":{}\n}', b"[]"],
            [
                b"",
                b"[",
                b"]",
                b"{",
                b"}",
                b",",
                b'"',
                b"\n",
                b" ",
                b"{}",
                b"],[",
                b"null",
                b"\\",
            ],
        ),
    ],
    ids=["delimited", "json"],
)
def test_fuzzed_files_match_reference_reader(spark, suffix, start, bodies, pieces):
    rng = random.Random(0)
    fuzzed_inputs = {
        start + mutate(rng, rng.choice(bodies), pieces) for _ in range(6000)
    }
    contents = {
        f"{content.removeprefix(start)}.{suffix}": content for content in fuzzed_inputs
    }
    expected = []
    for name, content in contents.items():
        status, parsed_lines = plain.read_file(name, content)
        expected += [
            (name, status, *line) for line in parsed_lines or [[None] * len(FIELDS)]
        ]
    assert_same_rows(
        read(spark, contents).select("file_name", "status", *FIELDS), expected
    )


def test_uses_preferred_header_alias_and_preserves_extra_columns(spark):
    rows = [["Upph?? l?nu", *HEADER, "Note", "Note"], ["99", *RECORD, "first", ""]]
    result = read(spark, {"a.csv": files.delimited(rows)})
    assert lines(result) == [TYPED_RECORD]
    assert result.first().extra == [
        ("Upph?? l?nu", "99"),
        ("Note", "first"),
        ("Note", None),
    ]


def test_omitted_cells_and_numeric_invoices(spark):
    sparse_row = [None, "Höfn", None, None, ("", "<v>7.0E1</v>")]
    sheet = [HEADER, sparse_row, ["44409", "", None, "x", 1.5, 3]]
    assert lines(read(spark, {"a.xlsx": files.workbook(sheet)})) == [
        (None, "Höfn", None, None, "70", None),
        (None, None, None, "x", "1.5", 3.0),
    ]


@pytest.mark.parametrize(
    "name, write",
    [
        ("a.csv", lambda rows: files.delimited(rows, encoding="utf-16")),
        ("a.json", files.json_lines),
        ("a.xlsx", files.workbook),
    ],
)
def test_large_files_and_fields_are_not_truncated(spark, name, write):
    long_name = 'a "long",\nname ' * 30_000
    rows = [HEADER, *[RECORD] * 30_000, [*RECORD[:2], long_name, *RECORD[3:]]]
    result = read(spark, {name: write(rows)})
    assert summarize_files(result, []).first().line_count == 30_001
    assert result.filter("line_no = 30001").first().vendor == long_name


def test_stores_latest_successful_response_per_load_and_file_name(spark, tmp_path):
    defaults = {
        "load_id": 1,
        "window_label": "w",
        "fetched_at": FIXED_TIMESTAMP,
        "http_status": 200,
    }
    responses = [
        defaults
        | {
            "response_id": 9,
            "content": b"early",
            "fetched_at": FIXED_TIMESTAMP.replace(hour=1),
        },
        defaults | {"response_id": 1, "content": b"tied"},
        defaults | {"response_id": 2, "content": b"last"},
        defaults | {"response_id": 3, "content": b"error page", "http_status": 503},
        defaults | {"response_id": 4, "content": b"other load", "load_id": 2},
    ]
    log = store_downloads(
        make_df(spark, "export_responses", responses),
        f"{tmp_path}/files",
        f"{tmp_path}/log",
    )
    stored = Table(spark, f"{tmp_path}/files").read().orderBy("load_id")
    assert collect_tuples(stored.select("load_id", "file_name", "content")) == [
        (1, "payments_w.csv", b"last"),
        (2, "payments_w.csv", b"other load"),
    ]
    assert collect_tuples(log.filter("status = 'failed'").select("response_id")) == [
        (3,)
    ]


def test_preserves_extra_numbers_verbatim_and_rejects_out_of_range_cells(spark):
    header = [*files.HEADER, " Rate ", "Upph?? l?nu"]
    line = ["2024-01-05", "b", "v", "c"]
    numeric_cells = [("", f"<v>{text}</v>") for text in ("7.0", "2.50", "1.0", "9")]
    json_content = files.json_array([header, [*line, "7", 2.5, 0, 9]]).replace(
        b": 0", b": 1.50e0"
    )
    out_of_range_cell = ("", '</c><c r="XFE2"><v>1</v>')
    contents = {
        "a.xlsx": files.workbook([header, line + numeric_cells]),
        "b.json": json_content,
        "too_wide.xlsx": files.workbook([header, [*line, out_of_range_cell]]),
    }
    raw_df = make_df(
        spark,
        "raw_files",
        [{"file_name": n, "content": c} for n, c in contents.items()],
    )
    result = read_exports(raw_df).orderBy("file_name")
    assert collect_tuples(
        result.select("status", "invoice_no", "amount", format_extra("extra"))
    ) == [
        ("ok", "7", 2.5, "Rate=1.0"),
        ("ok", "7", 2.5, "Rate=1.50e0"),
        ("unreadable", None, None, ""),
    ]
