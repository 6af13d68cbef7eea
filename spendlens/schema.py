"""Ledger field definitions, export header mappings and input table schemas."""

FIELD_TYPES = {
    "paid_on": "date",
    "buyer": "string",
    "vendor": "string",
    "category": "string",
    "invoice_no": "string",
    "amount": "double",
}
FIELDS = list(FIELD_TYPES)
LINE_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in FIELD_TYPES.items()
)
NAME_FIELDS = ["buyer", "vendor", "category"]
REQUIRED_FIELDS = ["paid_on", "buyer", "category", "amount"]

# Inclusive date range of a line's source export.
CHUNK_FIELDS = ["chunk_from", "chunk_to"]

# Column added when reading a monthly ledger: lower and upper bounds on the month's payment dates.
PAID_SPAN = "paid_span"

# The provider's buyer, vendor and category IDs, available as request filters.
ID_FIELDS = ["org_id", "vendor_id", "type_id"]

# Raw file names consist of this prefix, the window label and the file extension.
FILE_PREFIX = "payments_"

# Column headers used in the provider's exports.
EXPORT_HEADERS = {
    "paid_on": "Dags.greiðslu",
    "buyer": "Kaupandi",
    "vendor": "Birgi",
    "category": "Tegund",
    "invoice_no": "Númer reiknings",
    "amount": "Upphæð línu",
}

INPUT_SCHEMAS = {
    "ledger_lines": f"{LINE_SCHEMA}, chunk_from date, chunk_to date",
    "provider_lines": (
        "published_at timestamp, booked_on date, org_id bigint, vendor_id bigint, type_id bigint, "
        "paid_text string, buyer string, vendor string, category string, invoice_no string, "
        "amount_text string"
    ),
    "load_requests": (
        "load_id bigint, date_from string, date_to string, org_id bigint, vendor_id bigint, "
        "type_id bigint, force_download boolean, exact_day boolean"
    ),
    "export_responses": (
        "response_id bigint, load_id bigint, window_label string, fetched_at timestamp, "
        "http_status int, content_type string, content binary"
    ),
    "raw_files": (
        "file_id bigint, load_id bigint, file_name string, modified_at timestamp, content binary"
    ),
    "name_fixes": "bad_name string, good_name string",
    "explorer_views": (
        "view_id bigint, year int, buyer string, vendor string, category string, page int, "
        "page_size int"
    ),
    "drilldown_views": (
        "view_id bigint, parent_dim string, parent_value string, child_dim string, "
        "child_value string, year int, page int, page_size int"
    ),
    "anomaly_views": (
        "view_id bigint, year int, direction string, dim string, dim_value string, page int, "
        "page_size int, sort_by string, sort_desc boolean"
    ),
    "report_views": "view_id bigint, mode string, buyer string, category string, year int",
    "refresh_requests": "load_id bigint, org_id bigint, force_download boolean",
}
INPUT_SCHEMAS["refresh_responses"] = INPUT_SCHEMAS["export_responses"]
INPUT_SCHEMAS["refresh_files"] = INPUT_SCHEMAS["raw_files"]


def get_header_variants(field: str) -> list[str]:
    """Return a field's header variants by priority: original, Latin-1 mojibake, ASCII with ``?``."""
    header = EXPORT_HEADERS[field]
    mojibake_header = header.encode("utf-8").decode("latin-1")
    ascii_header = header.encode("ascii", "replace").decode("ascii")
    return list(dict.fromkeys([header, mojibake_header, ascii_header]))
