"""Deep pagination of ledger lines, newest first.

Sorting an entire scope to reach a deep page would shuffle most of the ledger. Instead, daily line
counts determine which days a page spans, and only those days are read and sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from spendlens.functions.dates import is_date_in
from spendlens.operators.joins import join_views
from spendlens.operators.ranking import SortOrder, number_rows
from spendlens.operators.scopes import (
    get_filter_columns,
    passes_filters,
    prune_month_partitions,
    with_year,
)

# Rows per page for drill-down records and anomalies.
DEFAULT_PAGE_SIZE = 100
MIN_PAGE_SIZE = 25
MAX_PAGE_SIZE = 500


def clamp_page(rows: DataFrame, total_rows: str) -> DataFrame:
    """Clamp ``page_size`` and ``page`` to valid ranges for ``total_rows``, and add ``page_count``."""
    page_size = expr(
        f"least(greatest(nvl(page_size, {DEFAULT_PAGE_SIZE}), {MIN_PAGE_SIZE}), {MAX_PAGE_SIZE})"
    )
    return (
        rows.withColumn("page_size", page_size)
        .withColumn(
            "page_count",
            expr(f"greatest(({total_rows} + page_size - 1) div page_size, 1)"),
        )
        .withColumn("page", expr("least(greatest(page, 1), page_count)"))
    )


def with_page_offsets(daily_counts: DataFrame) -> DataFrame:
    """Add each day's offset from the start of its view's page (``day_start``) and an ``on_page`` flag.

    ``daily_counts`` has one row per ``view_id`` and ``paid_on``, with the day's ``row_count`` and
    the view's ``page`` and ``page_size``. A window partition has at most one row per calendar day.
    """
    running_count = (
        "sum(row_count) OVER "
        "(PARTITION BY view_id ORDER BY paid_on DESC NULLS LAST ROWS UNBOUNDED PRECEDING)"
    )
    return daily_counts.selectExpr(
        "*", f"{running_count} - row_count - (page - 1L) * page_size AS day_start"
    ).selectExpr(
        "*",
        "greatest(day_start, 0) < least(day_start + row_count, page_size) AS on_page",
    )


def get_page_lines(
    ledger: DataFrame, day_offsets: DataFrame, order_by: SortOrder
) -> DataFrame:
    """Return the lines on each view's page, with their ``pos`` and the view's columns.

    ``day_offsets`` is the materialized output of ``with_page_offsets``, including the view filters.
    ``order_by`` sorts the lines within a day. The date list has at most one entry per calendar day
    and is pushed down to the scan.
    """
    day_offsets = day_offsets.filter("on_page")
    dates, has_null_dates, max_daily_rows = day_offsets.selectExpr(
        "collect_set(string(paid_on))",
        "count_if(paid_on IS NULL) > 0",
        "nvl(max(row_count), 0)",
    ).first()
    if not has_null_dates:
        ledger = prune_month_partitions(ledger, [(day, day) for day in dates])
    lines = ledger.filter(
        is_date_in("paid_on", dates) | (isnull("paid_on") & has_null_dates)
    )
    day_key = expr("nvl(string(paid_on), '')")
    candidates = (
        join_views(
            with_year(lines).withColumn("_day", day_key),
            day_offsets.withColumn("_day", day_key).drop(
                "paid_on", "on_page", "row_count"
            ),
            "_day",
        )
        .filter(passes_filters(day_offsets))
        .drop("_day", "year", *get_filter_columns(day_offsets))
    )
    return (
        number_rows(
            candidates, ["view_id", "day_start"], order_by, largest_group=max_daily_rows
        )
        .filter("day_start + pos BETWEEN 1 AND page_size")
        .withColumn("pos", expr("int(day_start + pos)"))
        .drop("day_start", "group_size")
    )
