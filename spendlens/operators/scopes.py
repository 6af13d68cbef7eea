"""Filter rows to the scope of each view.

A views table stores its filters in ``want_COLUMN`` columns. A row is in a view's scope if it
matches all of the view's non-null filters. All views are evaluated in a single pass over the rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spendlens.functions.dates import paid_in_year
from spendlens.operators.joins import join_views
from spendlens.schema import PAID_SPAN

_FILTER_PREFIX = "want_"


def filter_ledger(
    ledger: DataFrame, year: int | None = None, **filters: str | None
) -> DataFrame:
    """Filter the ledger by payment year and field values. None means no filter.

    The predicates are simple comparisons, so they are pushed down to the Parquet scan.
    """
    if year is not None:
        ledger = ledger.filter(paid_in_year(year := int(year)))
        if date.min.year <= year <= date.max.year:
            ledger = prune_month_partitions(
                ledger, [(date(year, 1, 1), date(year, 12, 31))]
            )
    for field, value in filters.items():
        if value is not None:
            ledger = ledger.filter(col(field) == value)
    return ledger


def prune_month_partitions(
    ledger: DataFrame, date_ranges: Sequence[tuple[date | str, date | str]]
) -> DataFrame:
    """Prune monthly ledger partitions whose payment date span overlaps none of ``date_ranges``."""
    if PAID_SPAN not in ledger.columns:
        return ledger
    ranges_sql = ", ".join(
        f"array(DATE '{start}', DATE '{end}')" for start, end in date_ranges
    )
    overlaps = f"exists(array({ranges_sql}), r -> r[0] <= {PAID_SPAN}[1] AND r[1] >= {PAID_SPAN}[0])"
    return ledger.filter(
        f"{PAID_SPAN} IS NULL OR {overlaps}" if date_ranges else "false"
    )


def with_year(ledger: DataFrame) -> DataFrame:
    """Add the calendar year of payment."""
    return ledger.withColumn("year", F.year("paid_on"))


def field_named_by(selector_col: str, fields: Sequence[str]) -> Column:
    """Return the value of the field named in ``selector_col``, or null if it is not in ``fields``."""
    branches = " ".join(f"WHEN '{field}' THEN {field}" for field in fields)
    return expr(f"CASE {selector_col} {branches} END")


def get_filter_columns(views: DataFrame) -> list[str]:
    """Return the filter columns, which ``views`` lists from most to least selective."""
    return [name for name in views.columns if name.startswith(_FILTER_PREFIX)]


def passes_filters(views: DataFrame) -> Column:
    """Build a predicate that is true when a row joined to a view matches that view's filters."""
    predicates = (
        f"({filter_col} IS NULL OR {filter_col} = {filter_col.removeprefix(_FILTER_PREFIX)})"
        for filter_col in get_filter_columns(views)
    )
    return expr(" AND ".join(predicates))


def match_views(rows: DataFrame, views: DataFrame) -> DataFrame:
    """Join each row to the views whose filters it matches.

    Joining directly on optional filters would require a nested loop join. Instead, each view's join
    key is a hash of its first non-null filter, or 0 if it has none. Each row probes a hash join with
    one key per filter column plus 0, and the full predicate is evaluated only on those matches.
    """
    filter_cols = get_filter_columns(views)
    dtypes = dict(rows.dtypes)
    row_keys, view_key_branches = [], []
    for index, filter_col in enumerate(filter_cols, 1):
        field = filter_col.removeprefix(_FILTER_PREFIX)
        # Encode the column index in the key's remainder so a row cannot match the same view twice.
        key_template = f"hash({{}}) * {len(filter_cols) + 1}L + {index}"
        row_keys.append(key_template.format(field))
        cast_filter = f"try_cast({filter_col} AS {dtypes[field]})"
        view_key_branches.append(
            f"WHEN {filter_col} IS NOT NULL THEN {key_template.format(cast_filter)}"
        )
    keyed_rows = rows.selectExpr(
        "*", f"explode(array({', '.join(row_keys)}, 0L)) AS _key"
    )
    keyed_views = views.selectExpr(
        "*", f"CASE {' '.join(view_key_branches)} ELSE 0L END AS _key"
    )
    candidates = join_views(keyed_rows, keyed_views, "_key")
    return candidates.filter(passes_filters(views)).drop("_key", *filter_cols)


def aggregate_views(
    rows: DataFrame,
    views: DataFrame,
    group_cols: Sequence[Column | str],
    aggregates: Sequence[Column],
    settings: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each view's rows and join the view's columns onto the results.

    Views are deduplicated on their filters and the ``settings`` columns the aggregation reads, so
    each distinct scope is computed once. Many views are unfiltered, so this saves most of the work.
    """
    scope_window = Window.partitionBy(*get_filter_columns(views), *settings)
    views = views.withColumn("_scope", F.min("view_id").over(scope_window))
    scopes = views.filter("view_id = _scope").select(
        "_scope", *settings, *get_filter_columns(views)
    )
    groups = (
        match_views(rows, scopes)
        .groupBy("_scope", *settings, *group_cols)
        .agg(*aggregates)
    )
    return join_views(groups, views, "_scope", *settings).drop("_scope")
