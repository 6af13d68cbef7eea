"""Parse export files of any format into typed ledger lines in a single pass, without a shuffle.

``files`` is a DataFrame with ``file_name`` and binary ``content`` columns. Each format's parser
only produces a header and string records; column mapping, type conversion and validation are shared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    rint,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from spendlens.functions.arrays import let
from spendlens.functions.parsing import parse_amount, parse_date, parse_serial_date
from spendlens.functions.sniffing import (
    find_column_index,
    decode_text,
    file_extension,
    detect_encoding,
)
from spendlens.schema import FIELDS, INPUT_SCHEMAS, REQUIRED_FIELDS
from spendlens.sources.archives import read_active_sheet, any_sheet_has_data
from spendlens.sources.delimited import parse_delimited_table, with_decoded_text
from spendlens.sources.json_text import parse_json_table, decode_json_text
from spendlens.storage import files as file_system

FILE_KINDS = ("delimited", "json", "workbook", "unfinished")

# Statuses of successfully parsed files, including those with no lines.
USABLE_STATUSES = ("ok", "empty")

_PARSERS = {"paid_on": parse_date, "amount": parse_amount}


def read_folder(spark: SparkSession, path: str, load_id: int = 0) -> DataFrame:
    """Read a directory or a single file into a DataFrame with the ``raw_files`` schema.

    Returns an empty DataFrame if the path does not exist. Spark skips zero-byte files, but they
    represent empty exports, so they are added from the directory listing.
    """
    if not file_system.exists(spark, path):
        return spark.read.schema(INPUT_SCHEMAS["raw_files"]).parquet()
    files_df = spark.read.load(path, format="binaryFile").drop("length")
    if empty_files := file_system.list_empty_files(spark, path):
        empty_files_df = spark.createDataFrame(
            empty_files, "path string, millis bigint"
        )
        files_df = files_df.union(
            empty_files_df.selectExpr("path", "timestamp_millis(millis)", "X''")
        )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        lit(load_id).cast("bigint").alias("load_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def filter_by_kind(files: DataFrame, kinds: Sequence[str] = FILE_KINDS) -> DataFrame:
    """Add a ``kind`` column and filter to ``kinds``. Unknown extensions default to delimited."""
    extension = file_extension("file_name")
    kind = (
        when(extension == "xlsx", "workbook")
        .when(extension == "json", "json")
        .when(extension == "download", "unfinished")
        .otherwise("delimited")
    )
    return files.withColumn("kind", kind).filter(col("kind").isin(*kinds))


def read_exports(files: DataFrame, kinds: Sequence[str] = FILE_KINDS) -> DataFrame:
    """Return one row per line of each ``ok`` file, and one with null ``line_no`` per other file.

    Keeps all input columns except ``content``, and adds ``kind``, ``status``, ``line_no``, the six
    ledger fields and ``extra`` (unmapped columns as strings). The other statuses are ``skipped``
    (still downloading), ``unreadable``, ``html``, ``empty`` and ``missing_columns``.
    """
    field_indices = {
        f"_{field}_at": find_column_index(field, "_table.header") for field in FIELDS
    }
    status = f"""CASE
        WHEN kind = 'unfinished' THEN 'skipped'
        WHEN _table IS NULL THEN if(kind = 'delimited', 'html', 'unreadable')
        WHEN size(_table.records) = 0 THEN 'empty'
        WHEN {" OR ".join(f"_{field}_at IS NULL" for field in REQUIRED_FIELDS)}
            THEN 'missing_columns'
        ELSE 'ok'
    END"""
    extra_columns = f"""filter(
        transform(_table.header, (header, place) -> struct(header AS header, place AS place)),
        column -> NOT nvl(column.place IN ({", ".join(field_indices)}), false)
    )"""
    passthrough_columns = [name for name in files.columns if name != "content"]
    records = (
        _with_parsed_table(filter_by_kind(files, kinds), kinds)
        .withColumns(field_indices)
        .selectExpr("*", f"{status} AS status", f"{extra_columns} AS _extra")
        .selectExpr(
            "*",
            "posexplode_outer(if(status = 'ok', _table.records, NULL)) AS (_place, _record)",
        )
    )
    raw_values = {
        field: expr(f"nullif(get(_record, _{field}_at), '')") for field in FIELDS
    }
    typed_values = raw_values | {
        field: parse(raw_values[field]) for field, parse in _PARSERS.items()
    }
    return records.select(
        *passthrough_columns,
        "kind",
        "status",
        expr("_place + 1 AS line_no"),
        *(value.alias(field) for field, value in typed_values.items()),
        expr(
            "transform(_extra, c -> struct(c.header AS header, "
            "nullif(get(_record, c.place), '') AS value)) AS extra"
        ),
    )


def summarize_files(parsed_lines: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Aggregate ``read_exports`` output to one row per file, identified by ``key_columns``."""
    return parsed_lines.groupBy(*key_columns, "kind", "status").agg(
        expr("count(line_no) AS line_count"),
        expr("min(paid_on) AS first_paid_on"),
        expr("max(paid_on) AS last_paid_on"),
        expr("sum(amount) AS amount_sum"),
    )


def profile_text_files(files: DataFrame) -> DataFrame:
    """Return the size, encoding, delimiter and ``is_html`` flag of each delimited file."""
    return with_decoded_text(filter_by_kind(files, ["delimited"])).selectExpr(
        "file_id",
        "bigint(length(content)) AS byte_count",
        "encoding",
        "delimiter",
        "is_html",
    )


def probe_files(files: DataFrame) -> DataFrame:
    """Add ``has_data``, a quick check for content after the header. Does not validate the data."""
    extension = file_extension("file_name")
    content = col("content")
    is_text = extension.isin("csv", "tsv", "txt")
    has_data = (
        when(
            is_text, decode_text("content", "_encoding").rlike(r"(?U)\A[^\n]*+\n\s*+\S")
        )
        .when(
            extension == "json", decode_json_text("content").rlike(r"\A(?:\{|\[(?!\]))")
        )
        .when(
            extension == "xlsx", any_sheet_has_data(when(extension == "xlsx", content))
        )
        .otherwise(length(content) > 0)
    )
    return (
        files.withColumn("_encoding", when(is_text, detect_encoding("content")))
        .withColumn("has_data", has_data.eqNullSafe(True))
        .drop("_encoding")
    )


def _with_parsed_table(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Add the parsed ``_table`` column. Each parser receives null for files of other kinds."""

    def get_content(kind: str) -> Column:
        return expr(f"if(kind = '{kind}', content, NULL)")

    tables = []
    if "workbook" in kinds:
        files = files.withColumn("_sheet", read_active_sheet(get_content("workbook")))
        tables.append(_parse_workbook_table("_sheet"))
    if "json" in kinds:
        files = files.withColumn("_json", get_content("json"))
        tables.append(parse_json_table("_json"))
    if "delimited" in kinds:
        files = with_decoded_text(
            files.withColumn("_delimited", get_content("delimited")), "_delimited"
        )
        tables.append(parse_delimited_table())
    # Explode a single-element array so Spark does not re-parse at every reference to the table.
    return files.withColumn("_table", explode(array(coalesce(*tables))))


def _parse_workbook_table(sheet_col: str) -> Column:
    """Return a sheet's header and records, with dates and numeric codes normalized.

    Excel serial dates become date strings, and whole numbers in string fields become plain digits.
    Numbers in other columns are left unchanged.
    """
    rows = col(f"{sheet_col}.rows")
    from_1904 = col(f"{sheet_col}.from_1904")
    header = f"get({sheet_col}.rows, 0).cells"
    text_indices = array(
        *(find_column_index(field, header) for field in FIELDS if field not in _PARSERS)
    )
    indices = struct(
        find_column_index("paid_on", header).alias("date"), text_indices.alias("texts")
    )

    def normalize_row(row: Column, indices: Column) -> Column:
        def normalize_cell(cell: Column, index: Column) -> Column:
            number = cell.try_cast("double")
            digits = when(
                number == rint(number), cell.try_cast("decimal(38)").cast("string")
            )
            return (
                when(~array_contains(row.numeric, index), cell)
                .when(
                    index == indices["date"],
                    parse_serial_date(number, from_1904).cast("string"),
                )
                .when(array_contains(indices["texts"], index), coalesce(digits, cell))
                .otherwise(cell)
            )

        return transform(row.cells, normalize_cell)

    def build_records(indices: Column) -> Column:
        return transform(
            F.slice(rows, 2, size(rows)), lambda row: normalize_row(row, indices)
        )

    table = struct(
        expr(header).alias("header"), let(indices, build_records).alias("records")
    )
    return when(isnotnull(sheet_col), table)
