"""Readers for ZIP archives and XLSX workbooks, which Spark has no built-in functions to open.

These Arrow UDFs only extract raw bytes and cell text. Header detection, type casting and
validation happen in Spark, as they do for every other format.
"""

import io
import lzma
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORKBOOK_PATH = "xl/workbook.xml"
_MAX_COLUMNS = 16_384
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
)

_UNPACKED_TYPE = pa.struct(
    {"is_workbook": pa.bool_(), "name": pa.string(), "content": pa.binary()}
)
_SHEET_ROW_TYPE = pa.struct(
    {"cells": pa.list_(pa.string()), "numeric": pa.list_(pa.int32())}
)
_SHEET_TYPE = pa.struct({"from_1904": pa.bool_(), "rows": pa.list_(_SHEET_ROW_TYPE)})


def extract_first_member(content: Column) -> Column:
    """Extract the ``name`` and ``content`` of an archive's first member.

    For an XLSX workbook, only the ``is_workbook`` flag is set.
    """
    return _apply_archive_reader(content, _read_first_member, _UNPACKED_TYPE)


def read_active_sheet(content: Column) -> Column:
    """Read a workbook's date system and the non-empty ``rows`` of its active sheet.

    Each row holds the text of its ``cells`` in column order and the indices of the ``numeric`` ones.
    """
    return _apply_archive_reader(content, _parse_active_sheet, _SHEET_TYPE)


def any_sheet_has_data(content: Column) -> Column:
    """Check whether any sheet has at least two rows containing a value or a formula."""
    return _apply_archive_reader(content, _has_two_rows, pa.bool_())


def _apply_archive_reader(
    content: Column, reader: Callable, return_type: pa.DataType
) -> Column:
    """Apply ``reader`` to each archive, returning null for missing or corrupt archives."""

    def try_read(data: bytes | None):
        try:
            return data and reader(zipfile.ZipFile(io.BytesIO(data)))
        except _CORRUPT_ARCHIVE_ERRORS:
            return None

    def read_archives(batch: pa.Array) -> pa.Array:
        return pa.array((try_read(data.as_py() or None) for data in batch), return_type)

    return arrow_udf(read_archives, from_arrow_type(return_type))(content)


def _read_first_member(archive: zipfile.ZipFile) -> dict:
    if _WORKBOOK_PATH in map(str.lower, archive.namelist()):
        return {"is_workbook": True}
    member = archive.infolist()[0]
    return {
        "is_workbook": False,
        "name": member.filename,
        "content": archive.read(member),
    }


class _Workbook:
    """Reader for XLSX archive parts. Sheets are streamed, so only cell text stays in memory."""

    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        self.members = {name.lower(): name for name in archive.namelist()}
        self.links = self.whole("xl/_rels/workbook.xml.rels")
        self.strings = [
            _join_text_runs(item)
            for part in self.parts("sharedStrings").values()
            for item in self.stream(part, "si")
        ]

    def whole(self, part: str) -> Element:
        return ElementTree.fromstring(self.archive.read(self.members[part.lower()]))

    def stream(self, part: str, tag: str) -> Iterator[Element]:
        tag_suffix = f"}}{tag}"
        for _, element in ElementTree.iterparse(
            self.archive.open(self.members[part.lower()])
        ):
            if element.tag.endswith(tag_suffix) or element.tag == tag:
                yield element
                element.clear()

    def parts(self, rel_type: str) -> dict[str, str]:
        """Return the part paths for a relationship type, keyed by relationship ID."""
        return {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in self.links
            if rel.get("Type", "").endswith(f"/{rel_type}")
        }


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _join_text_runs(text: Element) -> str:
    ns = _get_namespace(text)
    return "".join(
        run.findtext(f"{ns}t", "") for run in [text, *text.findall(f"{ns}r")]
    )


def _parse_cell_text(cell: Element, ns: str, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext(f"{ns}v")
    if not value:
        return "".join(map(_join_text_runs, cell.findall(f"{ns}is")))
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return value


def _parse_sheet_row(row: Element, shared_strings: list[str]) -> dict:
    ns = _get_namespace(row)
    cells = []
    numeric_indices = []
    for cell in row.findall(f"{ns}c"):
        column_number = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            column_number = column_number * 26 + int(letter, 36) - 9
        if column_number > _MAX_COLUMNS:
            raise ValueError(
                "A cell lies beyond the last column that a workbook can have"
            )
        cells.extend([""] * (column_number - 1 - len(cells)))
        if cell.get("t", "n") == "n":
            numeric_indices.append(len(cells))
        cells.append(_parse_cell_text(cell, ns, shared_strings))
    return {"cells": cells, "numeric": numeric_indices}


def _parse_active_sheet(archive: zipfile.ZipFile) -> dict:
    workbook = _Workbook(archive)
    root = workbook.whole(_WORKBOOK_PATH)

    def get_attributes(tag: str) -> list[dict]:
        nodes = root.iter(_get_namespace(root) + tag)
        return [
            {key.rpartition("}")[2]: value for key, value in e.items()} for e in nodes
        ] or [{}]

    sheet = get_attributes("sheet")[
        int(get_attributes("workbookView")[0].get("activeTab", 0))
    ]
    part = workbook.parts("worksheet")[sheet["id"]]
    rows = (
        _parse_sheet_row(row, workbook.strings) for row in workbook.stream(part, "row")
    )
    return {
        "from_1904": get_attributes("workbookPr")[0].get("date1904") in ("1", "true"),
        "rows": [row for row in rows if any(row["cells"])],
    }


def _has_two_rows(archive: zipfile.ZipFile) -> bool:
    workbook = _Workbook(archive)

    def has_data(row: Element) -> bool:
        ns = _get_namespace(row)
        return any(
            (
                _parse_cell_text(cell, ns, workbook.strings)
                + cell.findtext(f"{ns}f", "")
            ).strip()
            for cell in row.findall(f"{ns}c")
        )

    sheets = (
        workbook.stream(part, "row") for part in workbook.parts("worksheet").values()
    )
    return any(len(list(islice(filter(has_data, rows), 2))) == 2 for rows in sheets)
