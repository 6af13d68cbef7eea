"""Pure-Python, per-file reference implementations of the ingest rules, used to verify the Spark jobs."""

import io
import json
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby
from xml.dom import minidom

from tests.files import HEADER

FIELDS = ["paid_on", "buyer", "vendor", "category", "invoice_no", "amount"]


class RawNumber(float):
    """A float that preserves its source text."""

    def __init__(self, raw_text: str):
        self.written = raw_text


class ParsedLine(tuple):
    """A tuple of a line's six fields, with an ``extra_text`` attribute."""

    extra_text = ""


def to_date(value) -> date | None:
    if not isinstance(value, str):
        return value
    date_formats = {
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?": "%Y-%m-%d",
        r"\d\d\.\d\d\.\d{4}": "%d.%m.%Y",
    }
    for pattern, date_format in date_formats.items():
        if re.fullmatch(pattern, value.strip(" ")):
            try:
                return datetime.strptime(value.strip(" ")[:10], date_format).date()
            except ValueError:
                break
    return None


def to_amount(value) -> float | None:
    if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(value)):
        return float(value) if math.isfinite(float(value)) else None
    return None


def detect_file_format(file_name: str) -> str:
    formats = {".xlsx": "workbook", ".json": "json", ".download": "unfinished"}
    return next(
        (fmt for suffix, fmt in formats.items() if file_name.lower().endswith(suffix)),
        "delimited",
    )


def profile(file_name: str, content: bytes) -> tuple[str, str, str, bool]:
    """Return a file's decoded text, detected encoding and delimiter, and whether it is HTML."""
    even_nuls = content[:4096:2].count(0)
    odd_nuls = content[1:4096:2].count(0)
    if even_nuls or odd_nuls:
        encoding = (
            "utf-16"
            if even_nuls == odd_nuls
            else "utf-16-be" if even_nuls > odd_nuls else "utf-16-le"
        )
    else:
        encoding = (
            "utf-8"
            if content.decode("utf-8", "ignore").encode() == content
            else "latin-1"
        )
    codec = "utf-16-le" if encoding == "utf-16" else encoding
    text = content.decode(codec, "replace").removeprefix("\ufeff")
    inferred_delimiter = max(",;\t|", key=text.split("\n")[0].count)
    delimiter = "\t" if file_name.lower().endswith(".tsv") else inferred_delimiter
    return (
        text,
        encoding,
        delimiter,
        text.lstrip().lower().startswith(("<!doctype", "<html")),
    )


def split_records(text: str, delimiter: str) -> list[tuple[str, list[str] | None]]:
    """Return each record's raw text and parsed fields (None if a quote is unterminated)."""
    records = []
    fields = [""]
    start = 0
    state = "start"
    pos = 0
    while pos < len(text):
        char, step = text[pos], 1
        if state == "quoted":
            if text.startswith('""', pos):
                fields[-1], step = fields[-1] + '"', 2
            elif char == '"':
                state = "plain"
            else:
                fields[-1] += char
        elif text.startswith(("\n", "\r\n"), pos):
            step = 1 if char == "\n" else 2
            records.append((text[start:pos], fields))
            fields, start, state = [""], pos + step, "start"
        elif char == delimiter:
            fields, state = [*fields, ""], "start"
        elif char == '"' and state == "start":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + char, "plain"
        pos += step
    records.append(
        (re.sub(r"\r?\n\Z", "", text[start:]), None if state == "quoted" else fields)
    )
    return [record for record in records if record[0]]


def read_json_rows(content: bytes) -> list[list]:
    text = content.decode("utf-8-sig")
    parse = json.JSONDecoder(parse_float=RawNumber).decode
    try:
        parsed = parse(text)
        objects = parsed if isinstance(parsed, list) else [parsed]
    except ValueError:
        objects = [parse(line) for line in text.split("\n") if line.strip()]
    header = list(dict.fromkeys(key for entry in objects for key in entry.keys()))
    return [header, *([entry.get(key) for key in header] for entry in objects)]


def read_sheets(content: bytes) -> tuple[list[list[list]], int, date]:
    """Return each sheet's non-empty rows, the active sheet index and the workbook's date epoch."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data
            for element in node.getElementsByTagName(tag)
            for c in element.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if not raw_value:
            return get_text(cell, "t") or None
        return (
            shared_strings[int(raw_value)] or None
            if cell_type == "s"
            else raw_value if cell_type else RawNumber(raw_value)
        )

    def parse_row(row) -> list:
        cells = {
            cell.getAttribute("r")[0]: parse_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        return [cells.get(letter) for letter in "ABCDEFGHIJKLMNOP"]

    relationships = [
        dict(e.attributes.items())
        for e in find_elements("_rels/workbook.xml.rels", "Relationship")
    ]
    shared_string_parts = [
        rel["Target"] for rel in relationships if rel["Type"].endswith("sharedStrings")
    ]
    shared_strings = [
        get_text(item, "t")
        for part in shared_string_parts
        for item in find_elements(part, "si")
    ]
    targets = {rel["Id"]: rel["Target"] for rel in relationships}
    sheet_parts = [
        targets[sheet.getAttribute("r:id")]
        for sheet in find_elements("workbook.xml", "sheet")
    ]
    sheets = [
        [r for r in map(parse_row, find_elements(part, "row")) if set(r) != {None}]
        for part in sheet_parts
    ]
    active_index = int(
        find_elements("workbook.xml", "workbookView")[0].getAttribute("activeTab")
    )
    uses_1904_epoch = find_elements("workbook.xml", "workbookPr")[0].getAttribute(
        "date1904"
    ) in ("1", "true")
    return (
        sheets,
        active_index,
        date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30),
    )


def find_field_indices(header: list) -> list[int | None]:
    names = [str(name).strip(" ") for name in header]
    header_variants = (
        [name, name.encode().decode("latin-1"), re.sub(r"[^ -~]", "?", name)]
        for name in HEADER
    )
    return [
        next((names.index(v) for v in variants if v in names), None)
        for variants in header_variants
    ]


def read_file(file_name: str, content: bytes) -> tuple[str, list[tuple]]:
    """Parse a file and return its status and typed lines."""
    file_format, epoch = detect_file_format(file_name), None
    if file_format == "unfinished":
        return "skipped", []
    if file_format == "delimited":
        text, _, delimiter, is_html = profile(file_name, content)
        if is_html:
            return "html", []
        rows = [fields for _, fields in split_records(text, delimiter)]
        rows = [fields for fields in rows if fields and len(fields) == len(rows[0])]
    else:
        try:
            if file_format == "json":
                rows = read_json_rows(content)
            else:
                sheets, active_index, epoch = read_sheets(content)
                rows = sheets[active_index]
        except (ValueError, AttributeError, zipfile.BadZipFile):
            return "unreadable", []
    if len(rows) < 2:
        return "empty", []
    field_indices = find_field_indices(rows[0])
    if None in (field_indices[0], field_indices[1], field_indices[3], field_indices[5]):
        return "missing_columns", []
    headers = [str(header or "").strip(" ") for header in rows[0]]
    extra_columns = [
        (header, i)
        for i, header in enumerate(headers)
        if 0 not in find_field_indices([header])
    ]
    return "ok", [
        _parse_line(row, field_indices, extra_columns, epoch) for row in rows[1:]
    ]


def _parse_line(
    row: list,
    field_indices: list,
    extra_columns: list[tuple[str, int]],
    epoch: date | None,
) -> ParsedLine:
    line = ParsedLine(
        _cast_values([None if i is None else row[i] for i in field_indices], epoch)
    )
    cells = [
        (header, getattr(row[i], "written", row[i])) for header, i in extra_columns
    ]
    line.extra_text = "; ".join(
        sorted(f"{h}={v}" for h, v in cells if v not in (None, ""))
    )
    return line


def _cast_values(values: list, epoch: date | None) -> tuple:
    paid_on, *texts, amount = values
    if isinstance(paid_on, float):
        paid_on = (
            epoch + timedelta(days=math.floor(paid_on))
            if abs(paid_on) < 600_000
            else None
        )
    texts = (
        str(int(text)) if isinstance(text, float) else text or None for text in texts
    )
    return to_date(paid_on), *texts, to_amount(amount)


def has_data(file_name: str, content: bytes) -> bool:
    if file_name.lower().endswith((".csv", ".tsv", ".txt")):
        return bool(profile(file_name, content)[0].partition("\n")[2].strip())
    if detect_file_format(file_name) == "json":
        return content.lstrip()[:1] in (b"{", b"[") and content.lstrip()[:2] != b"[]"
    if detect_file_format(file_name) == "workbook":
        return (
            zipfile.is_zipfile(io.BytesIO(content))
            and max(map(len, read_sheets(content)[0])) > 1
        )
    return bool(content)


def infer_column_type(values: list[str]) -> str:
    values = [value.strip(" ") for value in values]
    no_leading_zeros = not any(re.match(r"[+-]?0\d", value) for value in values)
    type_matches = {
        "bigint": no_leading_zeros
        and all(re.fullmatch(r"[+-]?\d{1,18}", value) for value in values),
        "double": no_leading_zeros
        and all(to_amount(value) is not None for value in values),
        "date": all(map(to_date, values)),
    }
    return next(
        (dtype for dtype, matches in type_matches.items() if matches and values),
        "string",
    )


def land_response(response: dict) -> tuple[str, str | None, str | None, bytes | None]:
    """Return a response's landing status, detected format, file name and content."""
    body = response["content"]
    content_type = (response["content_type"] or "").lower()
    if body is None or (response["http_status"] or 500) >= 400:
        return "failed", None, None, None
    head = body[:2048].lstrip()
    format_checks = [
        ("zip", head.startswith(b"PK")),
        ("json", head.startswith((b"{", b"["))),
        ("tsv", 9 in head and 10 in head),
        ("zip", "zip" in content_type),
        ("json", "json" in content_type),
    ]
    file_format = next((fmt for fmt, matches in format_checks if matches), "csv")
    if file_format == "zip":
        try:
            archive = zipfile.ZipFile(io.BytesIO(body))
            first_member = archive.namelist()[0]
        except (zipfile.BadZipFile, IndexError):
            return "bad_archive", file_format, None, None
        if "xl/workbook.xml" not in [name.lower() for name in archive.namelist()]:
            return "landed", file_format, first_member, archive.read(first_member)
        file_format = "xlsx"
    return (
        "landed",
        file_format,
        f"payments_{response['window_label']}.{file_format}",
        body,
    )


def read_response(response: dict) -> tuple[str, list[tuple]]:
    status, _, file_name, content = land_response(response)
    return read_file(file_name, content) if status == "landed" else (status, [])


def arrival(response: dict) -> tuple:
    return response["fetched_at"], response["response_id"]


def window_labels(request: dict) -> list[str]:
    date_strings = [request["date_from"], request["date_to"]]
    start_date, end_date = map(to_date, date_strings)
    if [str(start_date), str(end_date)] != date_strings:
        return []
    days = (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    )
    months = (list(month) for _, month in groupby(days, lambda day: day.month))
    return [f"{month[0]:%Y%m%d}_{month[-1]:%Y%m%d}" for month in months]


def resolve_window_files(
    request: dict, load_files: dict[str, bytes], responses: list[dict]
) -> dict[str, tuple]:
    """Map each window to its origin (``cached`` or its landing status), file name and content."""
    windows = {}
    for label in window_labels(request):
        candidates = [
            f"payments_{label}.{suffix}" for suffix in ("xlsx", "csv", "tsv", "json")
        ]
        cached_name = next(
            (
                name
                for name in candidates
                if name in load_files and not request["force_download"]
            ),
            None,
        )
        window_key = (request["load_id"], label)
        attempts = [
            r for r in responses if (r["load_id"], r["window_label"]) == window_key
        ]
        if cached_name:
            windows[label] = ("cached", cached_name, load_files[cached_name])
        else:
            status, _, *file = (
                land_response(max(attempts, key=arrival))
                if attempts
                else ("failed", *[None] * 3)
            )
            windows[label] = (status, *file)
    return windows


def get_load_files(load_id: int, raw_files: list[dict]) -> dict[str, bytes]:
    return {
        file["file_name"]: file["content"]
        for file in raw_files
        if file["load_id"] == load_id
    }


def probe_load(request: dict, raw_files: list[dict], responses: list[dict]) -> tuple:
    """Search for a load's first window with data; return the load ID, status, label and start date."""
    windows = resolve_window_files(
        request, get_load_files(request["load_id"], raw_files), responses
    )
    for label, (_, file_name, content) in windows.items():
        read_status = file_name and read_file(file_name, content)[0]
        if read_status != "empty":
            status = "found" if read_status == "ok" else "failed"
            return request["load_id"], status, label, date.fromisoformat(label[:8])
    return request["load_id"], "no_data" if windows else "invalid_range", None, None


def run_load(
    request: dict, raw_files: list[dict], responses: list[dict]
) -> tuple[tuple, list]:
    """Return a load's outcome and its lines, each paired with its window label."""
    load_id = request["load_id"]
    labels = window_labels(request)
    load_files = get_load_files(load_id, raw_files)
    window_files = resolve_window_files(request, load_files, responses)
    n_cached = sum(origin == "cached" for origin, _, _ in window_files.values())
    windows = {
        label: (origin, []) if file_name is None else read_file(file_name, content)
        for label, (origin, file_name, content) in window_files.items()
    }
    needs_fallback = bool(labels) and windows[labels[0]][0] in ("failed", "empty")
    use_fallback = needs_fallback and "export.xlsx" in load_files
    if use_fallback:
        windows = {"fallback": read_file("export.xlsx", load_files["export.xlsx"])}
    failures = [
        (label, read_status)
        for label, (read_status, _) in windows.items()
        if read_status not in ("ok", "empty")
    ]
    rows = [(label, line) for label, (_, lines) in windows.items() for line in lines]
    rows = [] if failures else rows
    status = (
        "loaded"
        if rows
        else "failed" if failures else "no_data" if labels else "invalid_range"
    )
    first_failure = failures[0] if failures else (None, None)
    return (
        load_id,
        status,
        len(labels),
        n_cached,
        use_fallback,
        *first_failure,
        len(rows),
    ), rows


def non_null_values(lines: list[tuple], field_index: int) -> list:
    return [line[field_index] for line in lines if line[field_index] is not None]


def expected_latest_windows(responses: list[dict]) -> list[tuple]:
    attempts_by_window = defaultdict(list)
    for response in sorted(responses, key=arrival):
        attempts_by_window[response["load_id"], response["window_label"]].append(
            response
        )
    expected = []
    for window_key, attempts in attempts_by_window.items():
        results = [
            (response["response_id"], *read_response(response)) for response in attempts
        ]
        latest_valid_id, _, lines = [
            (None, None, []),
            *(r for r in results if r[1] in ("ok", "empty")),
        ][-1]
        expected.append(
            (
                *window_key,
                len(attempts),
                latest_valid_id,
                len(lines),
                float(sum(non_null_values(lines, 5))),
            )
        )
    return expected
