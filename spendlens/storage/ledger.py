"""Ledger storage: one row per paid invoice line. There is no key, so identical rows are valid."""

import json
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    spark_partition_id,
    trunc,
)

from spendlens.functions.dates import as_date, month_starts, expand_to_full_months
from spendlens.functions.parsing import parse_amount, parse_date
from spendlens.schema import (
    CHUNK_FIELDS,
    FIELD_TYPES,
    FIELDS,
    INPUT_SCHEMAS,
    PAID_SPAN,
    REQUIRED_FIELDS,
    get_header_variants,
)
from spendlens.storage.scratch import saturates_cores
from spendlens.storage.table import Table, has_unmanaged_data

_TEXT_PARSERS = {"paid_on": parse_date, "amount": parse_amount}
_MAX_FILES_PER_TASK = 2

# Ledger metadata: the adopted source ledger, the date ranges no longer read from that source, the
# provider ids used for loading, and the progress of an unfinished backfill.
_DEFAULT_METADATA = {"adopted": None, "replaced": [], "ids": None, "backfill": None}


def conform_ledger(rows: DataFrame) -> DataFrame:
    """Rename and cast columns to the ledger schema, preserving any extra columns.

    Columns may use the field names or any variant of the export headers. A missing vendor or
    invoice column is filled with nulls; any other missing field raises ``ValueError``.
    """
    columns = {name.strip(" "): name for name in reversed(rows.columns)}
    source_cols = {}
    for field in FIELDS:
        matches = [
            name for name in (field, *get_header_variants(field)) if name in columns
        ]
        if matches:
            source_cols[field] = columns[matches[0]]
    if missing := [field for field in REQUIRED_FIELDS if field not in source_cols]:
        raise ValueError(f"The ledger has no column for: {', '.join(missing)}")

    dtypes = dict(rows.dtypes)
    casts = {
        field: _cast_field(field, dtypes.get(source_cols.get(field)))
        for field, target_type in FIELD_TYPES.items()
        if dtypes.get(source_cols.get(field)) != target_type
    }
    if renames := {name: field for field, name in source_cols.items() if name != field}:
        rows = rows.withColumnsRenamed(renames)
    return rows.withColumns(casts) if casts else rows


def _cast_field(field: str, source_type: str | None) -> Column:
    if source_type is None:
        return lit(None).cast(FIELD_TYPES[field])
    if source_type == "string":
        return _TEXT_PARSERS[field](field)
    return col(field).try_cast(FIELD_TYPES[field])


def validate_chunk_schema(ledger: DataFrame) -> None:
    """Raise ``ValueError`` unless the six fields and the chunk bounds have their expected types."""
    dtypes = dict(ledger.dtypes)
    expected = FIELD_TYPES | dict.fromkeys(CHUNK_FIELDS, "date")
    if mismatches := [
        f"{name} {dtype}"
        for name, dtype in expected.items()
        if dtypes.get(name) != dtype
    ]:
        raise ValueError(f"The ledger needs these columns: {', '.join(mismatches)}")


def read_ledger(spark: SparkSession, path: str, conform: bool = True) -> DataFrame:
    """Read a published ledger, or a plain Parquet file or directory of ledger lines.

    Plain Parquet goes through ``conform_ledger`` unless ``conform`` is false. A monthly ledger
    gets a ``paid_span`` column, which date filters use for partition pruning.
    """
    ledger = MonthlyLedger(spark, path)
    if ledger.exists():
        return ledger.read(with_spans=True)
    if not has_unmanaged_data(spark, path):
        raise FileNotFoundError(
            f"There is no ledger at {path}; load or backfill one first"
        )
    lines = spark.read.parquet(path)
    return conform_ledger(lines) if conform else lines


class MonthlyLedger:
    """A ledger partitioned by ``part_month``, the month of each line's source export.

    Lines have no primary key, so the only safe way to reload a day is to replace everything from
    its export. A partition may contain lines paid long before its month, so each partition's
    payment date range is tracked in the metadata.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = Table(spark, path, partition_by="part_month")

    def exists(self) -> bool:
        """Return whether a ledger has been published at this path."""
        return self.table.exists()

    def adopt(self, source_path: str) -> "MonthlyLedger":
        """Initialize from an existing ledger without copying or modifying it.

        The source is read in place, except for months that are later replaced.
        """
        source = _with_part_month(read_ledger(self.spark, source_path))
        self.table.overwrite(
            source.limit(0), **_DEFAULT_METADATA | {"adopted": source_path}, spans={}
        )
        return self

    def read(self, with_spans: bool = False) -> DataFrame:
        """Read all current lines, optionally adding their partition's ``paid_span`` if known."""
        lines, metadata = self.table.read_with_notes()
        if with_spans and metadata.get("spans"):
            spans = from_json(
                lit(json.dumps(metadata["spans"])), "map<string, array<date>>"
            )
            lines = lines.withColumn(PAID_SPAN, spans[col("part_month").cast("string")])
        if not metadata.get("adopted"):
            return lines
        adopted = read_ledger(self.spark, metadata["adopted"])
        date_col = _month_source_column(adopted)
        for start, end in metadata["replaced"]:
            adopted = adopted.filter(
                f"{date_col} IS NULL OR {date_col} < '{start}' OR {date_col} > '{end}'"
            )
        return _with_part_month(adopted).unionByName(lines, allowMissingColumns=True)

    def read_or_empty(self) -> DataFrame:
        """Read all current lines, or return an empty DataFrame if the ledger does not exist yet."""
        if self.exists():
            return self.read()
        return _with_part_month(
            self.spark.read.schema(INPUT_SCHEMAS["ledger_lines"]).parquet()
        )

    def overwrite(self, lines: DataFrame) -> None:
        """Replace the whole ledger."""
        lines, get_spans = _observe_spans(_rebalance_by_month(lines), {})
        self.table.overwrite(lines, **_DEFAULT_METADATA, spans=get_spans)

    def whole_chunks(self, start: date, end: date) -> tuple[date, date]:
        """Expand a date range until it fully covers every stored chunk it overlaps."""
        lines = self._months(start, end)
        chunks = lines.select(*_chunk_bounds(lines)).distinct().collect()
        while True:
            bounds = [
                day
                for lo, hi in chunks
                if lo <= end and hi >= start
                for day in (lo, hi)
            ]
            if all(start <= day <= end for day in bounds):
                return start, end
            start, end = min(start, *bounds), max(end, *bounds)

    def replace_days(
        self, lines: DataFrame, start: date, end: date, ids: dict | None = None
    ) -> None:
        """Replace the chunks in a range from ``whole_chunks``, keeping the rest of those months."""
        if self.whole_chunks(start, end) != (start, end):
            raise ValueError(f"A stored chunk lies only partly within {start} to {end}")
        existing = self._months(start, end)
        retained = existing.filter(~_chunk_bounds(existing)[0].between(start, end))
        retained = retained.withColumns(
            dict(zip(CHUNK_FIELDS, _chunk_bounds(retained)))
        )
        self.replace_months(
            retained.unionByName(lines, allowMissingColumns=True), start, end, ids
        )

    def replace_months(
        self, lines: DataFrame, start: date, end: date, ids: dict | None = None, **notes
    ) -> None:
        """Overwrite every month that overlaps the range, clearing those with no new lines.

        A line outside those months fails the job before anything is committed. So does loading with
        different ``ids`` than before, since one buyer's lines would overwrite all other buyers'.
        """
        ids = {name: value for name, value in (ids or {}).items() if value is not None}
        metadata = self.table.notes()
        if metadata.get("ids") not in (None, ids):
            raise ValueError(
                f"{self.path} was loaded with the ids {metadata['ids']}, not {ids}"
            )
        first_day, last_day = expand_to_full_months(start, end)
        range_check = assert_true(
            col("part_month").between(first_day, last_day),
            f"A line lies outside the months from {first_day} to {last_day}",
        )
        ranges = {
            *map(tuple, metadata.get("replaced", [])),
            (str(first_day), str(last_day)),
        }
        validated = _with_part_month(lines).filter(range_check.isNull())
        notes |= {"replaced": sorted(ranges), "ids": ids}
        self.replace_listed(validated, month_starts(first_day, last_day), **notes)

    def replace_listed(self, lines: DataFrame, months: Iterable[date], **notes) -> None:
        """Overwrite the given months in the underlying table. All lines must belong to them."""
        months = set(map(str, months))
        existing_spans = self.table.notes().get("spans", {})
        retained_spans = {
            month: span for month, span in existing_spans.items() if month not in months
        }
        lines, get_spans = _observe_spans(_rebalance_by_month(lines), retained_spans)
        self.table.replace_partitions(lines, months, spans=get_spans, **notes)

    def _months(self, start: date, end: date) -> DataFrame:
        return self.read_or_empty().filter(
            col("part_month").between(*expand_to_full_months(start, end))
        )


def _month_source_column(lines: DataFrame) -> str:
    return "chunk_from" if "chunk_from" in lines.columns else "paid_on"


def _chunk_bounds(lines: DataFrame) -> list[Column]:
    """Return the chunk start and end columns, falling back to ``paid_on`` if missing or null."""
    names = [name if name in lines.columns else "paid_on" for name in CHUNK_FIELDS]
    return [coalesce(name, "paid_on") for name in names]


def _with_part_month(lines: DataFrame) -> DataFrame:
    return lines.drop(PAID_SPAN).withColumn(
        "part_month", trunc(_month_source_column(lines), "month")
    )


def _observe_spans(
    lines: DataFrame, existing_spans: dict
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed lines and a post-write callback that merges new and existing spans."""
    observation = Observation()
    paid_month = f"trunc(least(greatest(paid_on, DATE '{date.min}'), DATE '{date.max}'), 'month')"
    pairs = expr(
        f"collect_set(if(paid_on IS NULL, NULL, part_month || ' ' || {paid_month}))"
    )

    def get_spans() -> dict:
        new_spans = {}
        for month, paid in sorted(
            pair.split() for pair in observation.get["pairs"].split(",") if pair
        ):
            first_day, last_day = map(
                str, expand_to_full_months(as_date(paid), as_date(paid))
            )
            new_spans[month] = [new_spans.get(month, [first_day])[0], last_day]
        return existing_spans | new_spans

    return lines.observe(observation, array_join(pairs, ",").alias("pairs")), get_spans


def _rebalance_by_month(lines: DataFrame) -> DataFrame:
    """Rebalance lines so that a write partitioned by month produces few, well-sized files.

    Rebalancing gives a small month one file and splits a large one across tasks. Input is usually
    already ordered by month, so large inputs are checked first to see if the shuffle is needed.
    """
    lines = _with_part_month(lines)
    if saturates_cores(lines):
        output_files = lines.select(
            spark_partition_id().alias("task"), "part_month"
        ).distinct()
        files_per_task = output_files.selectExpr(
            "count(*) / greatest(count(DISTINCT task), 1)"
        ).first()[0]
        if files_per_task <= _MAX_FILES_PER_TASK:
            return lines
    return lines.hint("rebalance", "part_month")
