"""Spend reports by buyer and category, overall and per year.

All reports are computed from ``totals``, the output of ``report_totals``, so the ledger is scanned
once regardless of the number of reports. ``reports`` is the output of ``resolve_reports``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    sort_array,
)

from spendlens.functions.amounts import (
    SIGNED_SUM_COLUMNS,
    rollup_signed_sums,
    signed_sums,
    sum_or_zero,
)
from spendlens.functions.arrays import collect_list_ordered
from spendlens.functions.formatting import format_amount
from spendlens.operators.joins import join_views
from spendlens.operators.names import repair_names, unpivot_names
from spendlens.operators.ranking import number_rows, top_n_per_group
from spendlens.operators.scopes import filter_ledger, match_views, with_year
from spendlens.storage.scratch import materialize

# Report label for lines with a null category.
NO_CATEGORY = "(empty)"
MAX_SERIES = 12

_GROUP_LABEL_SQL = "if(by_category, buyer, category)"


def fill_missing_category(ledger: DataFrame) -> DataFrame:
    """Replace null categories with ``NO_CATEGORY``."""
    return ledger.fillna(NO_CATEGORY, ["category"])


def filter_category(ledger: DataFrame, category: str | None) -> DataFrame:
    """Filter lines by report category, using a predicate that is pushed down to the Parquet scan."""
    if category == NO_CATEGORY:
        return ledger.filter(isnull("category") | (col("category") == category))
    return filter_ledger(ledger, category=category)


def report_totals(ledger: DataFrame) -> DataFrame:
    """Compute signed sums and line counts per year, buyer and category. Supports streaming input."""
    lines = with_year(fill_missing_category(ledger))
    return lines.groupBy("year", "buyer", "category").agg(*signed_sums())


def resolve_reports(totals: DataFrame, views: DataFrame) -> DataFrame:
    """Resolve the mode of each ``report_views`` row and clear name filters that match no lines."""
    fields = ["buyer", "category"]
    selected_names = views.unpivot("view_id", fields, "dim", "name")
    match_flags = (
        join_views(unpivot_names(totals, fields), selected_names, "dim", "name")
        .groupBy("view_id")
        .agg(*(expr(f"any(dim = '{field}') AS has_{field}") for field in fields))
    )
    return materialize(
        views.join(match_flags, "view_id", "left").selectExpr(
            "view_id",
            "mode <=> 'by_category' AS by_category",
            *(f"if(has_{field}, {field}, NULL) AS want_{field}" for field in fields),
            "year AS want_year",
        )
    )


def _drop_group_dim_filter(reports: DataFrame) -> DataFrame:
    """Clear the filter on each report's grouping dimension, which its table lists in full."""
    return reports.withColumns(
        {
            "want_buyer": expr("if(by_category, NULL, want_buyer)"),
            "want_category": expr("if(by_category, want_category, NULL)"),
        }
    )


def build_report_tables(totals: DataFrame, reports: DataFrame) -> DataFrame:
    """Rank each report's groups by descending net spend, with a grand total row at ``pos`` 0."""
    groups = (
        match_views(totals, _drop_group_dim_filter(reports))
        .groupBy("view_id", expr(_GROUP_LABEL_SQL).alias("group_label"))
        .agg(*rollup_signed_sums())
    )
    order_by = [desc_nulls_last("total_sum"), asc_nulls_last("group_label")]
    ranked_groups = number_rows(groups, ["view_id"], order_by).select(
        "view_id", "pos", "group_label", *SIGNED_SUM_COLUMNS
    )
    grand_totals = (
        ranked_groups.unionByName(reports.select("view_id"), allowMissingColumns=True)
        .groupBy("view_id")
        .agg(expr("0L AS pos"), *rollup_signed_sums())
        .fillna(0)
    )
    return ranked_groups.unionByName(grand_totals, allowMissingColumns=True)


def build_display_tables(
    totals: DataFrame, reports: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Format ``build_report_tables`` output with a repaired ``display_label`` and whole-unit sums."""
    tables = materialize(build_report_tables(totals, reports))
    labelled = tables.withColumn("display_label", col("group_label"))
    sum_types = ("total", "positive", "negative")
    return repair_names(labelled, fixes, ["display_label"]).select(
        "view_id",
        "pos",
        "group_label",
        "display_label",
        *(
            format_amount(f"{sum_type}_sum").alias(f"{sum_type}_text")
            for sum_type in sum_types
        ),
        "row_count",
    )


def compute_option_totals(ledger: DataFrame, fixes: DataFrame) -> DataFrame:
    """Compute ledger-wide totals per buyer, per category, and across all non-null buyers."""
    name_totals = (
        fill_missing_category(ledger)
        .unpivot("amount", ["buyer", "category"], "section", "name")
        .filter("name IS NOT NULL")
        .groupBy("section", "name")
        .agg(expr("sum(amount) AS total_sum"), expr("count(*) AS row_count"))
    )
    numbered = number_rows(name_totals, ["section"], ["name"]).selectExpr(
        "*", "name AS display_name"
    )
    all_buyers = numbered.filter("section = 'buyer'").selectExpr(
        "'all_buyers' AS section",
        "1L AS pos",
        "nvl(sum(total_sum), 0) AS total_sum",
        "nvl(sum(row_count), 0) AS row_count",
    )
    return (
        repair_names(numbered, fixes, ["display_name"])
        .select("section", "pos", "name", "display_name", "total_sum", "row_count")
        .unionByName(all_buyers, allowMissingColumns=True)
    )


def _aggregate_yearly_series(totals: DataFrame, reports: DataFrame) -> DataFrame:
    return (
        match_views(totals.filter("year IS NOT NULL"), reports.drop("want_year"))
        .groupBy("view_id", "year", expr(_GROUP_LABEL_SQL).alias("series_name"))
        .agg(sum_or_zero("total_sum").alias("total_sum"))
    )


def compute_yearly_series(totals: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute each report's spend per year and series, filtered by buyer and category but not year."""
    series = _aggregate_yearly_series(totals, reports)
    numbered = number_rows(series, ["view_id"], ["year", asc_nulls_last("series_name")])
    return numbered.select("view_id", "pos", "year", "series_name", "total_sum")


def _aggregate_years(rows: DataFrame, output_col: str) -> DataFrame:
    return rows.groupBy("view_id").agg(
        sort_array(collect_set("year")).alias(output_col)
    )


def _get_top_series(series: DataFrame, limit: int) -> DataFrame:
    """Return each report's top series by spend, with parallel ``years`` and ``data`` arrays."""
    named_series = series.filter("series_name IS NOT NULL")
    series_totals = named_series.groupBy("view_id", "series_name").agg(
        expr("sum(total_sum) AS series_total"),
        expr("min(year) AS first_year"),
        expr("map_from_entries(collect_list(struct(year, total_sum))) AS by_year"),
    )
    order_by = [desc("series_total"), "first_year", "series_name"]
    return (
        top_n_per_group(series_totals, ["view_id"], order_by, limit)
        .join(_aggregate_years(series, "years"), "view_id")
        .selectExpr(
            "*", "transform(years, y -> nvl(try_element_at(by_year, y), 0)) AS data"
        )
    )


def build_top_series_grid(
    totals: DataFrame, reports: DataFrame, limit: int = MAX_SERIES
) -> DataFrame:
    """Return each report's top series, zero-filled across all years in which the report has lines."""
    series = materialize(_aggregate_yearly_series(totals, reports))
    return _get_top_series(series, limit).selectExpr(
        "view_id",
        "pos AS series_rank",
        "series_name",
        "series_total",
        "inline(arrays_zip(years, data)) AS (year, total_sum)",
    )


def build_chart_json(
    totals: DataFrame, reports: DataFrame, limit: int = MAX_SERIES
) -> DataFrame:
    """Build each report's chart data as JSON: axis labels, year options and datasets."""
    series = materialize(_aggregate_yearly_series(totals, reports))
    year_option_rows = match_views(
        totals, _drop_group_dim_filter(reports).drop("want_year")
    )
    datasets = (
        _get_top_series(series, limit)
        .groupBy("view_id")
        .agg(
            collect_list_ordered("pos", "struct(series_name AS label, data)").alias(
                "datasets"
            )
        )
    )
    return (
        reports.join(_aggregate_years(series, "labels"), "view_id", "left")
        .join(_aggregate_years(year_option_rows, "year_options"), "view_id", "left")
        .join(datasets, "view_id", "left")
        .selectExpr(
            "view_id",
            "nvl(to_json(CAST(labels AS array<string>)), '[]') AS labels_json",
            "nvl(to_json(CAST(year_options AS array<string>)), '[]') AS year_options_json",
            "nvl(to_json(datasets), '[]') AS datasets_json",
            "nvl(array_size(datasets), 0) AS series_count",
        )
    )
