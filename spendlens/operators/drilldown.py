"""Drill-down queries that break down the spend of one buyer, vendor or category.

``views`` has the columns of the ``drilldown_views`` input. A view's scope is the lines matching its
parent value and, if set, its child value. If the scope has no lines in the selected year, the view
falls back to all years. Exports always apply the year filter, with no fallback.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    isnull,
    lit,
    struct,
    when,
)

from spendlens.functions.amounts import sum_or_zero
from spendlens.operators.explorer import select_ledger_fields
from spendlens.operators.joins import join_views
from spendlens.operators.names import unpivot_names
from spendlens.operators.paging import clamp_page, with_page_offsets, get_page_lines
from spendlens.operators.ranking import top_n_per_group
from spendlens.operators.scopes import (
    aggregate_views,
    field_named_by,
    match_views,
    with_year,
)
from spendlens.schema import FIELDS, NAME_FIELDS
from spendlens.storage.scratch import materialize

PARENT_DIMS = NAME_FIELDS
CHILD_DIMS = [*NAME_FIELDS, "invoice_no"]
MAX_CHILDREN = 500

# Above this many views, use a join instead of inlining their values in the query plan.
MAX_LISTED_VIEWS = 10_000

_PARENT_KEY = ["parent_dim", "parent_value"]
_SELECTION_COLUMNS = [*_PARENT_KEY, "child_dim"]
_IN_YEAR = "nvl(year(paid_on) = chosen_year, false) AS in_year"


def resolve_scopes(ledger: DataFrame, views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidate ledger lines and the views with their resolved filters.

    Unknown dimensions and parent values are replaced by their defaults. For up to
    ``MAX_LISTED_VIEWS`` views, parent values are pushed down as a predicate on the ledger scan.
    """
    parent = col("parent_dim")
    child = col("child_dim")
    default_child_dim = expr("if(parent_dim = 'buyer', 'vendor', 'buyer')")
    views = views.withColumn(
        "parent_dim", when(parent.isin(PARENT_DIMS), parent).otherwise("buyer")
    ).withColumn(
        "child_dim",
        when(child.isin(CHILD_DIMS) & (child != parent), child).otherwise(
            default_child_dim
        ),
    )
    parent_keys = views.select(*_PARENT_KEY).take(MAX_LISTED_VIEWS + 1)
    if len(parent_keys) <= MAX_LISTED_VIEWS:
        lines, resolved = _resolve_by_scan(ledger, views, parent_keys)
    else:
        lines = ledger
        resolved = _resolve_by_join(ledger, views)
    filter_exprs = (
        f"CASE '{dim}' WHEN parent_dim THEN parent_value WHEN child_dim THEN child_value END "
        f"AS want_{dim}"
        for dim in ["vendor", "buyer", "category", "invoice_no"]
    )
    settings = ["child_value", "year AS chosen_year", "page", "page_size"]
    return lines, resolved.selectExpr(
        "view_id", *_SELECTION_COLUMNS, *settings, *filter_exprs
    )


def _resolve_by_scan(
    ledger: DataFrame, views: DataFrame, parent_keys: list[Row]
) -> tuple[DataFrame, DataFrame]:
    """Resolve parent values in one scan, defaulting unknown ones to the dimension's minimum."""
    requested = {
        dim: {value for key_dim, value in parent_keys if key_dim == dim}
        for dim in PARENT_DIMS
    }

    def summarize_dim(dim: str) -> Column:
        matched = collect_set(when(_is_among(dim, requested[dim]), col(dim)))
        return struct(F.min(dim), matched)

    value_exprs, predicates = [], []
    for dim, (min_value, matched) in zip(
        PARENT_DIMS, ledger.agg(*map(summarize_dim, PARENT_DIMS)).first()
    ):
        value = when(_is_among("parent_value", matched), col("parent_value")).otherwise(
            min_value
        )
        value_exprs.append(when(col("parent_dim") == dim, value))
        needs_default = len(matched) < len(requested[dim])
        predicates.append(
            _is_among(dim, [*matched, min_value] if needs_default else matched)
        )
    resolved = views.withColumn("parent_value", coalesce(*value_exprs))
    return ledger.filter(reduce(or_, predicates)), resolved


def _resolve_by_join(ledger: DataFrame, views: DataFrame) -> DataFrame:
    names = unpivot_names(ledger).toDF(*_PARENT_KEY)
    parent_keys = views.select(*_PARENT_KEY).distinct()
    matched = (
        join_views(names, parent_keys, *_PARENT_KEY)
        .distinct()
        .withColumn("found", lit(True))
    )
    min_values = ledger.agg(
        struct(*(F.min(dim).alias(dim) for dim in PARENT_DIMS))
    ).scalar()
    return materialize(
        views.join(matched, _PARENT_KEY, "left")
        .withColumn("least", min_values)
        .select("*", "least.*")
        .withColumn("first_value", field_named_by("parent_dim", PARENT_DIMS))
        .withColumn("parent_value", expr("if(found, parent_value, first_value)"))
        .select(*views.columns)
    )


def _is_among(column: str, values: Iterable[str | None]) -> Column:
    non_null_values = sorted(set(values) - {None})
    return col(column).isin(non_null_values) if non_null_values else lit(False)


def _filter_nonempty_scopes(scopes: DataFrame) -> DataFrame:
    """Drop scopes with a null parent value: their column is all null, so they match nothing."""
    return scopes.filter("parent_value IS NOT NULL")


def _get_scope_lines(lines: DataFrame, scopes: DataFrame) -> DataFrame:
    return match_views(lines, _filter_nonempty_scopes(scopes))


def _filter_year_with_fallback(summaries: DataFrame) -> DataFrame:
    """Keep each view's ``in_year`` rows, or all if it has none. Expects few rows per view."""
    has_year = F.max("in_year").over(Window.partitionBy("view_id"))
    return (
        summaries.withColumn("has_year", has_year)
        .filter("in_year = has_year")
        .drop("has_year")
    )


def _child_value() -> Column:
    return field_named_by("child_dim", CHILD_DIMS)


def _abs_amount_order() -> list:
    return [F.abs("amount_sum").desc_nulls_last(), "child_value"]


def _child_aggregates() -> list[Column]:
    return [expr("sum(amount) AS amount_sum"), expr("count(*) AS row_count")]


def summarize_selections(ledger: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's effective selection and the number of matching lines."""
    lines, scopes = resolve_scopes(ledger, views)
    counts = (
        _get_scope_lines(lines, scopes)
        .groupBy("view_id")
        .agg(
            expr("count(*) AS all_lines"),
            expr("count_if(year(paid_on) = chosen_year) AS year_lines"),
        )
    )
    return scopes.join(counts, "view_id", "left").selectExpr(
        "view_id",
        *_SELECTION_COLUMNS,
        "child_value",
        "if(year_lines > 0, chosen_year, NULL) AS year",
        "if(year_lines > 0, year_lines, nvl(all_lines, 0)) AS row_count",
    )


def compute_yearly_spend(ledger: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each view's spend per year, ignoring its year filter."""
    return (
        with_year(
            _get_scope_lines(*resolve_scopes(ledger, views)).filter(
                "paid_on IS NOT NULL"
            )
        )
        .groupBy("view_id", "year")
        .agg(sum_or_zero("amount").alias("amount_sum"))
    )


def get_top_children(
    ledger: DataFrame, views: DataFrame, count: int = MAX_CHILDREN
) -> DataFrame:
    """Return each view's top child values by absolute total amount.

    The selected year and the remaining years are ranked in one pass, which avoids an extra scan to
    check whether the year has lines. Null children count for that check but are not returned.
    """
    lines, scopes = resolve_scopes(ledger, views)
    child_totals = (
        _get_scope_lines(lines, scopes)
        .select(
            "view_id", expr(_IN_YEAR), _child_value().alias("child_value"), "amount"
        )
        .groupBy("view_id", "in_year", "child_value")
        .agg(*_child_aggregates())
    )
    sort_order = [isnull("child_value"), *_abs_amount_order()]
    top_children = _filter_year_with_fallback(
        top_n_per_group(child_totals, ["view_id", "in_year"], sort_order, count)
    )
    return (
        top_children.filter("child_value IS NOT NULL")
        .join(scopes.select("view_id", *_SELECTION_COLUMNS), "view_id")
        .select(
            "view_id",
            "pos",
            *_SELECTION_COLUMNS,
            "child_value",
            "amount_sum",
            "row_count",
        )
        .withColumn("amount_sum", expr("nvl(amount_sum, 0)"))
    )


def get_all_top_children(ledger: DataFrame, count: int = MAX_CHILDREN) -> DataFrame:
    """Return the top children of every parent value, for all nine dimension pairs.

    Reversed pairs such as buyer/vendor and vendor/buyer share a grouping set, so six sets suffice.
    """
    dim_pairs = [
        (parent, child)
        for parent in PARENT_DIMS
        for child in CHILD_DIMS
        if child != parent
    ]
    grouping_sets = [list(pair) for pair in combinations(CHILD_DIMS, 2)]
    stack_args = ", ".join(
        f"{index}, {parent}, {child}" for index, (parent, child) in enumerate(dim_pairs)
    )
    child_totals = (
        ledger.groupingSets(grouping_sets, *CHILD_DIMS)
        .agg(*_child_aggregates())
        .selectExpr(
            f"stack({len(dim_pairs)}, {stack_args}) AS (pair, parent_value, child_value)",
            "amount_sum",
            "row_count",
        )
        .filter("parent_value IS NOT NULL AND child_value IS NOT NULL")
    )
    parent_dims, child_dims = (lit(list(dims)) for dims in zip(*dim_pairs))
    return top_n_per_group(
        child_totals, ["parent_value", "pair"], _abs_amount_order(), count
    ).select(
        get(parent_dims, "pair").alias("parent_dim"),
        get(child_dims, "pair").alias("child_dim"),
        "parent_value",
        "pos",
        "child_value",
        expr("nvl(amount_sum, 0) AS amount_sum"),
        "row_count",
    )


def get_record_pages(ledger: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's requested page of lines, newest first, clamped to the last page."""
    lines, scopes = resolve_scopes(ledger, views)
    scopes = _filter_nonempty_scopes(scopes).drop("child_value")
    daily_counts = aggregate_views(
        lines, scopes, ["paid_on"], [expr("count(*) AS row_count")]
    )
    daily_counts = _filter_year_with_fallback(
        daily_counts.selectExpr("*", _IN_YEAR)
    ).selectExpr("*", "sum(row_count) OVER (PARTITION BY view_id) AS scope_lines")
    daily_counts = materialize(
        with_page_offsets(clamp_page(daily_counts, "scope_lines")).filter("on_page")
    )
    sort_order = [
        _child_value().asc_nulls_last(),
        asc_nulls_last("invoice_no"),
        asc_nulls_last("amount"),
    ]
    return get_page_lines(select_ledger_fields(lines), daily_counts, sort_order).select(
        "view_id",
        "pos",
        "page",
        "page_count",
        "paid_on",
        "parent_value",
        _child_value().alias("child_value"),
        "invoice_no",
        "amount",
    )


def get_export_lines(ledger: DataFrame, views: DataFrame) -> DataFrame:
    """Return all lines to export for each view."""
    lines = _get_scope_lines(*resolve_scopes(ledger, views))
    filtered_lines = lines.filter("chosen_year IS NULL OR chosen_year = year(paid_on)")
    return filtered_lines.select("view_id", *FIELDS)
