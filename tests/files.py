"""Export file builders for tests. All content, valid or malformed, is synthetic."""

import csv
import io
import json
import zipfile
from xml.sax.saxutils import escape

HEADER = [
    "Dags.greiðslu",
    "Kaupandi",
    "Birgi",
    "Tegund",
    "Númer reiknings",
    "Upphæð línu",
]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def delimited(
    rows: list[list], delimiter=",", encoding="utf-8", line_terminator="\n", **dialect
) -> bytes:
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=delimiter, lineterminator=line_terminator, **dialect
    ).writerows(rows)
    return buffer.getvalue().encode(encoding, "replace")


def json_array(rows: list[list], **json_options) -> bytes:
    return json.dumps(
        [dict(zip(rows[0], row)) for row in rows[1:]], **json_options
    ).encode()


def json_lines(rows: list[list]) -> bytes:
    return "\r\n".join(json.dumps(dict(zip(rows[0], row))) for row in rows[1:]).encode()


def archive(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def workbook(
    *sheets: list[list], active: int = 0, from_1904=False, shared=False
) -> bytes:
    """Build an XLSX file. Cells are text, numbers, None (omitted) or (attributes, inner XML)."""
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            runs = (value[:2], value[2:])
            text = "".join(
                f'<r><t xml:space="preserve">{escape(run)}</t></r>' for run in runs
            )
            shared_strings.append(f"<si>{text}</si>")
            inline = ('t="inlineStr"', f"<is>{text}</is>")
            value = ('t="s"', f"<v>{len(shared_strings) - 1}</v>") if shared else inline
        attributes, inner_xml = (
            value if isinstance(value, tuple) else ("", f"<v>{value}</v>")
        )
        return f'<c r="{cell_ref}" {attributes}>{inner_xml}</c>'

    def render_row(row_num: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(65 + col_idx)}{row_num}", v)
            for col_idx, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    members, sheets_xml, rels_xml = {}, "", ""
    for sheet_idx, rows in enumerate(sheets):
        sheet_path = f"worksheets/sheet{len(sheets) - sheet_idx}.xml"
        rows_xml = "".join(
            render_row(row_num, values) for row_num, values in enumerate(rows, 1)
        )
        members[f"xl/{sheet_path}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="S{sheet_idx}" sheetId="{sheet_idx + 1}" r:id="r{sheet_idx}"/>'
        rels_xml += f'<Relationship Id="r{sheet_idx}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{sheet_path}"/>'
    if shared:
        members["xl/strings.xml"] = (
            f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
        )
        rels_xml += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
    members["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    members["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        f'<bookViews><workbookView activeTab="{active}"/></bookViews>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    return archive(members)
