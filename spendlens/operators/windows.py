"""Validate load requests and split them into monthly download windows.

``requests`` has the schema of the ``load_requests`` input. The provider limits the size of an
export, so a date range is always fetched one calendar month at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    date_format,
    expr,
    lit,
    regexp_extract,
)

from spendlens.functions.dates import window_label
from spendlens.functions.parsing import parse_iso_date
from spendlens.schema import FILE_PREFIX

WINDOW_KEY = ["load_id", "window_label"]

# Extensions of reusable raw files, in order of preference.
CACHED_SUFFIXES = ["xlsx", "csv", "tsv", "json"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed ``first_day`` and ``last_day``, and any validation error as ``problem``."""
    error_sql = """CASE
        WHEN date_from IS NULL OR date_to IS NULL THEN 'missing_date'
        WHEN first_day IS NULL OR last_day IS NULL THEN 'invalid_date'
        WHEN first_day > last_day THEN 'reversed_range'
    END"""
    date_cols = {
        "first_day": parse_iso_date("date_from"),
        "last_day": parse_iso_date("date_to"),
    }
    return requests.withColumns(date_cols).withColumn("problem", expr(error_sql))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with the reason for each."""
    invalid = validate_requests(requests).filter("problem IS NOT NULL")
    return invalid.select("load_id", "date_from", "date_to", "problem")


def split_into_months(requests: DataFrame) -> DataFrame:
    """Return one row per valid request and calendar month, clipped to the requested range.

    ``from_text`` and ``to_text`` are the window bounds in the provider's date format.
    """
    return (
        validate_requests(requests)
        .filter("problem IS NULL")
        .selectExpr("*", "trunc(first_day, 'month') AS _first_month")
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(trunc(last_day, 'month'), _first_month)))) "
            "AS _months_later",
        )
        .selectExpr(
            *requests.columns,
            "greatest(add_months(_first_month, _months_later), first_day) AS start_date",
            "least(last_day(add_months(_first_month, _months_later)), last_day) AS end_date",
        )
        .withColumns(
            {
                "window_label": window_label("start_date", "end_date"),
                "from_text": date_format("start_date", "dd.MM.yyyy"),
                "to_text": date_format("end_date", "dd.MM.yyyy"),
            }
        )
    )


def plan_downloads(requests: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Decide for each window whether to ``reuse`` a raw file from the same load or ``download``.

    Files are matched by name; their contents are not read.
    """
    pattern = rf"\A{FILE_PREFIX}(\d{{8}}_\d{{8}})\.({'|'.join(CACHED_SUFFIXES)})\z"
    preference = array_position(
        lit(CACHED_SUFFIXES), regexp_extract("file_name", pattern, 2)
    )
    cached_files = (
        raw_files.filter(col("file_name").rlike(pattern))
        .withColumn("preference", preference)
        .groupBy(
            "load_id", regexp_extract("file_name", pattern, 1).alias("window_label")
        )
        .agg(
            expr("count(*) AS candidates"),
            expr("min(struct(preference, file_id, file_name)) AS best"),
        )
    )
    windows = split_into_months(requests)
    return (
        windows.join(cached_files, WINDOW_KEY, "left")
        .withColumn("best", expr("if(force_download, NULL, best)"))
        .selectExpr(
            *windows.columns,
            "if(best IS NULL, 'download', 'reuse') AS action",
            "int(nvl(candidates, 0)) AS candidate_count",
            "best.file_id",
            "best.file_name",
        )
    )
