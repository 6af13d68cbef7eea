"""Provider data availability for a table of requests.

``provider_lines`` has the columns of the input of that name. Many requests target the same large
buyer, so lines are never joined directly to requests. They are pre-aggregated to one row per day
for each requested combination of IDs, and each distinct query is evaluated once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    trunc,
    when,
)

from spendlens.functions.amounts import sum_or_zero
from spendlens.functions.dates import SEARCH_START
from spendlens.functions.parsing import parse_amount, parse_date, parse_iso_date
from spendlens.operators.windows import WINDOW_KEY, split_into_months
from spendlens.schema import ID_FIELDS
from spendlens.storage.lookup import apply_bloom_filter, count_keys, join_lookup
from spendlens.storage.scratch import materialize, materialize_for_join

# Non-null key for an ID filter: a bitmask of the IDs that are set, and the IDs (0 if unset).
_ID_FILTER_KEY = ["ids_set", *ID_FIELDS]
_ID_BITS = {name: 1 << index for index, name in enumerate(ID_FIELDS)}
_ID_MASK_SQL = " + ".join(
    f"if({name} IS NULL, 0, {bit})" for name, bit in _ID_BITS.items()
)


def parse_provider_lines(provider_lines: DataFrame) -> DataFrame:
    """Add parsed ``paid_on`` and ``amount``. Unparseable values become null; no row is dropped."""
    return provider_lines.withColumns(
        {"paid_on": parse_date("paid_text"), "amount": parse_amount("amount_text")}
    )


def _with_id_filter_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn("ids_set", expr(_ID_MASK_SQL)).fillna(0, ID_FIELDS)


def _collect_id_masks(id_filters: DataFrame) -> list[int]:
    """Return the sorted distinct ``ids_set`` bitmasks (at most eight)."""
    return sorted(id_filters.agg(collect_set("ids_set")).first()[0])


def _aggregate_requested_days(
    lines: DataFrame, requests: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Compute ``line_count`` and ``agg_exprs`` per requested ID filter and day with data.

    Each line is counted once per ID bitmask in use. A bounded-size Bloom filter drops nearly all
    unrequested ID combinations before aggregation; its false positives are never read.
    """
    id_filters = _with_id_filter_key(requests).select(*_ID_FILTER_KEY)
    masked_ids = {
        name: expr(f"if(ids_set & {bit} = 0, 0, {name})")
        for name, bit in _ID_BITS.items()
    }
    candidates = (
        lines.withColumn(
            "ids_set", explode(lit(_collect_id_masks(id_filters)).cast("array<int>"))
        )
        .filter(f"ids_set & ({_ID_MASK_SQL}) = ids_set")
        .withColumns(masked_ids)
    )
    return (
        apply_bloom_filter(
            candidates,
            id_filters.to(candidates.select(*_ID_FILTER_KEY).schema.toNullable()),
        )
        .groupBy(*_ID_FILTER_KEY, "booked_on")
        .agg(expr("count(*) AS line_count"), *map(expr, agg_exprs))
    )


def build_request_calendar(requests: DataFrame) -> DataFrame:
    """Build ``last_loads`` per ID filter and ``month``: the max ``load_id`` covering each day."""
    date_ranges = (
        _with_id_filter_key(split_into_months(requests))
        .groupBy(*_ID_FILTER_KEY, "start_date", "end_date")
        .agg(F.max("load_id").alias("load_id"))
    )
    last_load_template = (
        "max(if({} BETWEEN day(start_date) AND day(end_date), load_id, NULL))"
    )
    day_exprs = map(last_load_template.format, range(1, 32))
    return date_ranges.groupBy(
        *_ID_FILTER_KEY, trunc("start_date", "month").alias("month")
    ).agg(expr(f"array({', '.join(day_exprs)}) AS last_loads"))


def with_last_load(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``last_load``: the max ``load_id`` in a stored calendar that covers the line, or null.

    Runs one lookup join per ID bitmask in use, so lines are never duplicated.
    """
    enriched = lines.withColumn("last_load", lit(None).cast("bigint"))
    enriched = lines_with_month = enriched.withColumn(
        "month", trunc("booked_on", "month")
    )
    latest_load = expr("greatest(last_load, last_loads[day(booked_on) - 1])")
    for mask in _collect_id_masks(calendar):
        join_key = ["month", *(name for name, bit in _ID_BITS.items() if mask & bit)]
        lookup = materialize_for_join(
            calendar.filter(col("ids_set") == mask).select(*join_key, "last_loads")
        )
        enriched = join_lookup(
            enriched, lookup, join_key, count_keys(lines_with_month, join_key), "left"
        )
        enriched = enriched.withColumn("last_load", latest_load).drop("last_loads")
    return enriched.select(*lines.columns, "last_load")


def build_window_manifest(requests: DataFrame, provider_lines: DataFrame) -> DataFrame:
    """Compute the expected line count, amount and last publication time of each window's export."""
    query_key = [*_ID_FILTER_KEY, "start_date", "end_date"]
    requested_windows = _with_id_filter_key(split_into_months(requests)).select(
        *WINDOW_KEY, *query_key
    )
    distinct_windows = requested_windows.selectExpr(
        *query_key, "trunc(start_date, 'month') AS month"
    ).distinct()
    daily_totals = _aggregate_requested_days(
        parse_provider_lines(provider_lines),
        requests,
        "sum(amount) AS amount_sum",
        "max(published_at) AS published_at",
    ).selectExpr("*", "trunc(booked_on, 'month') AS month")
    keys_match = " AND ".join(
        f"windows.{name} = days.{name}" for name in [*_ID_FILTER_KEY, "month"]
    )
    join_condition = expr(f"{keys_match} AND booked_on BETWEEN start_date AND end_date")
    window_totals = materialize(
        distinct_windows.alias("windows")
        .join(daily_totals.alias("days"), join_condition, "left")
        .groupBy(*(f"windows.{name}" for name in query_key))
        .agg(
            expr("nvl(sum(line_count), 0) AS line_count"),
            sum_or_zero("amount_sum").alias("amount_sum"),
            expr("max(published_at) AS last_published_at"),
        )
    )
    return join_lookup(requested_windows, window_totals, query_key).drop(*query_key)


def find_earliest_dates(
    requests: DataFrame, provider_lines: DataFrame, today: date
) -> DataFrame:
    """Find each request's earliest date with data, truncated to the month unless ``exact_day``.

    Null bounds default to ``SEARCH_START`` and ``today``. Distinct start dates are unioned with the
    dates that have data, and a window function finds the next such date, so a window partition
    holds at most two rows per day.
    """

    def parse_bound(column: str, default: date) -> Column:
        return when(isnull(column), lit(default)).otherwise(parse_iso_date(column))

    search_ranges = _with_id_filter_key(requests).select(
        "load_id",
        "exact_day",
        *_ID_FILTER_KEY,
        parse_bound("date_from", SEARCH_START).alias("day"),
        parse_bound("date_to", today).alias("last_day"),
    )
    available_dates = _aggregate_requested_days(provider_lines, requests).selectExpr(
        *_ID_FILTER_KEY, "booked_on AS day", "booked_on"
    )
    over_clause = f"OVER (PARTITION BY {', '.join(_ID_FILTER_KEY)} ORDER BY day DESC)"
    next_dates = (
        search_ranges.select(*_ID_FILTER_KEY, "day")
        .distinct()
        .unionByName(available_dates, allowMissingColumns=True)
        .selectExpr("*", f"min(booked_on) {over_clause} AS next_day")
        .filter("booked_on IS NULL")
    )
    status_sql = """CASE
        WHEN day IS NULL OR last_day IS NULL THEN 'invalid_date'
        WHEN next_day <= last_day THEN 'found'
        ELSE 'no_data'
    END"""
    earliest_sql = "if(exact_day, next_day, greatest(trunc(next_day, 'month'), day))"
    return join_lookup(
        search_ranges,
        materialize_for_join(next_dates),
        [*_ID_FILTER_KEY, "day"],
        how="left",
    ).selectExpr(
        "load_id",
        f"{status_sql} AS status",
        f"if(next_day <= last_day, {earliest_sql}, NULL) AS earliest_on",
    )
