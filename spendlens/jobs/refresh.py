"""Backfill and incrementally refresh the monthly ledger.

Month partitions are overwritten in full and committed atomically. As a result, no day is
duplicated, an interrupted job leaves no partially written month, and reruns are idempotent.
"""

import logging
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from spendlens.functions.amounts import sum_or_zero
from spendlens.functions.dates import (
    SEARCH_START,
    as_date,
    validate_date_range,
    month_starts,
    expand_to_full_months,
)
from spendlens.jobs.anomalies import AnomalyTables, build_anomalies, totals_are_current
from spendlens.operators.anomalies import Limits
from spendlens.operators.quality import mark_superseded_lines
from spendlens.operators.windows import split_into_months
from spendlens.sources.inputs import create_input_row
from spendlens.sources.providers import Provider
from spendlens.storage.ledger import MonthlyLedger
from spendlens.storage.table import Table

log = logging.getLogger(__name__)

MONTHS_PER_BATCH = 24


def high_water_mark(lines: DataFrame) -> DataFrame:
    """Return a single row with ``latest_paid_on``, which is null if no line has a date."""
    return lines.agg(F.max("paid_on").alias("latest_paid_on"))


def summarize_months(lines: DataFrame, *extra_aggs) -> DataFrame:
    """Compute line counts, total amount, date range and any ``extra_aggs`` per ``part_month``."""
    return lines.groupBy("part_month").agg(
        expr("count(*) AS line_count"),
        expr("count_if(paid_on IS NULL) AS undated_lines"),
        expr("count_if(amount IS NULL) AS unpriced_lines"),
        sum_or_zero("amount").alias("amount_sum"),
        expr("min(paid_on) AS first_paid_on"),
        expr("max(paid_on) AS latest_paid_on"),
        *extra_aggs,
    )


def backfill(
    ledger: MonthlyLedger,
    provider: Provider,
    end: date | str,
    search_from: date | str = SEARCH_START,
    search_to: date | str | None = None,
    months_per_step: int = MONTHS_PER_BATCH,
) -> DataFrame:
    """Load everything from the provider's first month to ``end``, and return a summary per window.

    Months are committed in batches, each with a progress checkpoint. An interrupted backfill
    resumes from its checkpoint, and a completed one starts over.
    """
    end = as_date(end)
    start = provider.earliest(search_from, min(as_date(search_to or end), end))
    if start is not None:
        start = start.replace(day=1)
        _load_in_batches(ledger, provider, start, end, months_per_step)
    request = create_input_row(
        ledger.spark, "load_requests", date_from=start, date_to=end
    )
    return (
        split_into_months(request)
        .withColumn("part_month", trunc("start_date", "month"))
        .join(summarize_months(ledger.read_or_empty()), "part_month", "left")
        .select(
            "window_label",
            "line_count",
            "undated_lines",
            "amount_sum",
            "latest_paid_on",
        )
        .fillna(0)
    )


def reload_range(
    ledger: MonthlyLedger, provider: Provider, start: date | str, end: date | str
) -> DataFrame:
    """Reload the full months that overlap a date range, and compare every month before and after.

    A month's ``action`` is ``kept``, ``replaced``, ``added`` or, if it is now empty, ``cleared``.
    """
    first_day, last_day = expand_to_full_months(*validate_date_range(start, end))
    before = summarize_months(ledger.read_or_empty()).selectExpr(
        "part_month", "line_count AS lines_before", "amount_sum AS amount_before"
    )
    _load_range(ledger, provider, first_day, last_day)
    after = summarize_months(ledger.read()).selectExpr(
        "part_month", "line_count AS lines_after", "amount_sum AS amount_after"
    )
    action_expr = f"""CASE
        WHEN part_month NOT BETWEEN DATE '{first_day}' AND DATE '{last_day}' THEN 'kept'
        WHEN lines_after = 0 THEN 'cleared'
        WHEN lines_before = 0 THEN 'added'
        ELSE 'replaced'
    END AS action"""
    months = before.join(after, "part_month", "full").fillna(0)
    return months.selectExpr(
        "part_month",
        action_expr,
        "lines_before",
        "lines_after",
        "amount_before",
        "amount_after",
    )


def refresh(
    ledger: MonthlyLedger,
    provider: Provider,
    end: date | str,
    start: date | str | None = None,
    search_from: date | str = SEARCH_START,
) -> date | None:
    """Load up to ``end``, and return the first day loaded, or None if there was nothing to load.

    Loading begins with the month of ``start``, falling back to the ledger's high-water mark and then
    the provider's earliest date. Late-arriving lines for earlier months are not picked up, and the
    month of ``end`` retains only the days up to ``end``.
    """
    end = as_date(end)
    if start is not None:
        start, end = validate_date_range(start, end)
    start = start or high_water_mark(ledger.read_or_empty()).first()[0]
    start = start or provider.earliest(search_from, end)
    if start is None or start > end:
        log.info("There is nothing to load up to %s", end)
        return None
    _load_range(ledger, provider, start.replace(day=1), end)
    return start.replace(day=1)


def update(
    ledger: MonthlyLedger,
    provider: Provider,
    end: date | str,
    yearly_path: str,
    flags_path: str,
    start: date | str | None = None,
    search_from: date | str = SEARCH_START,
    limits: Limits = Limits(),
) -> AnomalyTables:
    """Run the scheduled update: ``refresh`` the ledger and, once committed, rebuild the anomaly tables.

    Normally only the years affected by the refresh are re-aggregated. If anything else has changed
    the ledger since the last build, including an interrupted update, all years are recomputed.
    """
    before = ledger.read() if totals_are_current(ledger, yearly_path) else None
    loaded_from = refresh(ledger, provider, end, start, search_from)
    from_year = (
        None
        if before is None
        else _first_changed_year(before, ledger.read(), loaded_from)
    )
    return build_anomalies(
        ledger.spark, ledger.path, yearly_path, flags_path, limits, from_year
    )


def repair_overlaps(
    lines: DataFrame, repaired: Table | MonthlyLedger, dropped: Table
) -> None:
    """Deduplicate the days covered by overlapping chunks and write the repaired ledger.

    The dropped lines are written first, so they are saved before the repaired ledger is committed.
    """
    marked = mark_superseded_lines(lines)
    dropped.overwrite(marked.filter("superseded").drop("superseded"))
    repaired.overwrite(marked.filter("NOT superseded").drop("superseded"))


def _first_changed_year(
    before: DataFrame, after: DataFrame, loaded_from: date | None
) -> int:
    """Return the earliest affected year by ``paid_on``, since a partition can hold much older payments."""
    if loaded_from is None:
        return date.max.year
    payment_dates = before.select("part_month", "paid_on").union(
        after.select("part_month", "paid_on")
    )
    min_year_df = payment_dates.filter(col("part_month") >= loaded_from).selectExpr(
        "year(min(paid_on))"
    )
    return min_year_df.first()[0] or date.max.year


def _load_range(
    ledger: MonthlyLedger, provider: Provider, start: date, end: date, **metadata
) -> None:
    ledger.replace_months(
        provider.export(start, end), start, end, provider.ids, **metadata
    )
    log.info("Loaded %s to %s into %s", start, end, ledger.path)


def _load_in_batches(
    ledger: MonthlyLedger,
    provider: Provider,
    start: date,
    end: date,
    months_per_step: int,
) -> None:
    checkpoint = ledger.table.notes().get("backfill") or {}
    resume_at = (
        as_date(checkpoint["next"]) if checkpoint.get("start") == str(start) else start
    )
    for months in batched(month_starts(resume_at, end), months_per_step):
        first_day, last_day = expand_to_full_months(months[0], months[-1])
        checkpoint = (
            {"start": str(start), "next": str(last_day + timedelta(1))}
            if last_day < end
            else None
        )
        _load_range(
            ledger, provider, first_day, min(last_day, end), backfill=checkpoint
        )
