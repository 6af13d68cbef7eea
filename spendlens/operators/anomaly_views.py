"""Queries over anomaly flags: ranked pagination, custom sorting, trends and flag details.

``flags`` is the stored table, and ``views`` has the columns of the ``anomaly_views`` input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collate,
    collect_list,
    concat_ws,
    desc,
    sort_array,
    struct,
    to_json,
    when,
)

from spendlens.functions.amounts import sum_or_zero
from spendlens.functions.arrays import collect_list_ordered
from spendlens.functions.formatting import format_amount, format_percent, format_score
from spendlens.operators.anomalies import (
    FLAG_KEY,
    SERIES_KEY,
    Limits,
    flag_anomalous_years,
    yearly_totals,
)
from spendlens.operators.paging import clamp_page
from spendlens.operators.ranking import SortOrder, number_rows, top_n_per_group
from spendlens.operators.scopes import field_named_by, match_views
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize

DISPLAY_COLUMNS = [
    "year",
    "direction",
    "anomaly_score",
    "yoy_real_pct",
    "yoy_real_change",
    "actual_real",
    "prior_real",
    *SERIES_KEY,
]
TREND_COLUMNS = ["flag_count", "abs_change_sum", "increase_sum", "decrease_sum"]
MAX_INVOICES = 5

_SORTABLE_NUMERIC_COLUMNS = [
    "year",
    "yoy_real_pct",
    "yoy_real_change",
    "actual_real",
    "prior_real",
]
_SORTABLE_TEXT_COLUMNS = ["direction", *SERIES_KEY]
SORTABLE_COLUMNS = [*_SORTABLE_NUMERIC_COLUMNS, *_SORTABLE_TEXT_COLUMNS]


def ranking_order() -> list[Column | str]:
    """Return the default sort order: score and absolute change descending, then the flag key."""
    return [desc("anomaly_score"), desc("abs_change_real"), *FLAG_KEY]


def _with_view_filters(views: DataFrame) -> DataFrame:
    return views.selectExpr(
        "* EXCEPT (year, direction, dim, dim_value)",
        "if(dim = 'vendor', dim_value, NULL) AS want_vendor",
        "if(dim = 'buyer', dim_value, NULL) AS want_buyer",
        "if(dim IN ('buyer', 'vendor'), NULL, dim_value) AS want_category",
        "year AS want_year",
        "direction AS want_direction",
    )


def get_view_flags(flags: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's flags. ``dim_value`` filters on ``dim``, which defaults to category."""
    return match_views(flags, _with_view_filters(views))


def _rank_view_flags(
    flags: DataFrame, views: DataFrame, sort_order: SortOrder
) -> DataFrame:
    return number_rows(
        get_view_flags(flags, views),
        ["view_id"],
        sort_order,
        largest_group=flags.count(),
    )


def get_ranked_pages(flags: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's requested page of ranked flags, clamped to the last page."""
    ranked = _rank_view_flags(flags, views, ranking_order())
    page_rows = clamp_page(ranked, "group_size").filter(
        "(pos - 1) div page_size + 1 = page"
    )
    return page_rows.select(
        "view_id",
        F.expr("int((pos - 1) % page_size + 1) AS pos"),
        *DISPLAY_COLUMNS,
        format_score("anomaly_score").alias("score_text"),
        format_percent(col("yoy_real_pct")).alias("pct_text"),
        F.expr("group_size AS flag_count"),
        "page",
        "page_count",
    )


def with_row_labels(pages: DataFrame) -> DataFrame:
    """Add formatted amounts and a ``row_id`` (unique per page) to ``get_ranked_pages`` output."""
    return pages.withColumns(
        {
            "change_text": format_amount("yoy_real_change"),
            "actual_text": format_amount("actual_real"),
            "prior_text": format_amount("prior_real"),
            "row_id": concat_ws(":", col("pos") - 1, *FLAG_KEY),
        }
    )


def sort_flags(
    flags: DataFrame, views: DataFrame, locale: str = "UNICODE"
) -> DataFrame:
    """Sort each view's flags by its ``sort_by`` column, breaking ties by the default ranking.

    Text collation is case- and accent-insensitive. Pass a ``locale`` such as ``is`` for
    language-specific ordering.
    """
    descending = F.expr("nvl(sort_desc, false)")
    numeric_key = field_named_by("sort_by", _SORTABLE_NUMERIC_COLUMNS)
    text_key = collate(
        field_named_by("sort_by", _SORTABLE_TEXT_COLUMNS), f"{locale}_CI_AI"
    )
    sort_order = [
        *(when(descending, key).desc() for key in (numeric_key, text_key)),
        *(when(~descending, key).asc() for key in (numeric_key, text_key)),
        *ranking_order(),
    ]
    sorted_flags = _rank_view_flags(flags, views, sort_order)
    return sorted_flags.select("view_id", "pos", *DISPLAY_COLUMNS).drop("anomaly_score")


def compute_yearly_trend(flags: DataFrame, views: DataFrame) -> DataFrame:
    """Aggregate flag counts and changes per view and year, ignoring year and direction filters."""
    return (
        match_views(
            flags, _with_view_filters(views).drop("want_year", "want_direction")
        )
        .groupBy("view_id", "year")
        .agg(
            F.expr("count(*) AS flag_count"),
            F.expr("sum(abs_change_real) AS abs_change_sum"),
            F.expr("sum(greatest(yoy_real_change, 0)) AS increase_sum"),
            F.expr("sum(greatest(-yoy_real_change, 0)) AS decrease_sum"),
        )
    )


def build_trend_json(flags: DataFrame, views: DataFrame) -> DataFrame:
    """Serialize each view's trend as year-aligned JSON arrays for a chart."""
    array_exprs = {"labels_json": "string(year)"} | {
        f"{name}_json": name for name in TREND_COLUMNS
    }
    charts = (
        compute_yearly_trend(flags, views)
        .groupBy("view_id")
        .agg(
            *(
                to_json(collect_list_ordered("year", expr)).alias(name)
                for name, expr in array_exprs.items()
            )
        )
    )
    return views.select("view_id").join(charts, "view_id", "left").fillna("[]")


def with_history(flags: DataFrame, yearly: DataFrame) -> DataFrame:
    """Add ``history``: the series' ``year``, ``amount`` and ``amount_text``, sorted by year.

    The array is empty if the series is missing from ``yearly``.
    """
    history_entry = struct(
        "year",
        F.expr("nvl(actual_real, 0) AS amount"),
        format_amount("actual_real").alias("amount_text"),
    )
    histories = (
        yearly.join(flags.select(*SERIES_KEY), SERIES_KEY, "left_semi")
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(history_entry)).alias("history"))
    )
    return flags.join(histories, SERIES_KEY, "left").select(
        *flags.columns, F.expr("nvl(history, array()) AS history")
    )


def get_top_invoices(
    ledger: DataFrame, limits: Limits = Limits(), count: int = MAX_INVOICES
) -> DataFrame:
    """Return each flag's top invoices by absolute amount, with their share of the yearly total.

    Increases are attributed to the flagged year and decreases to the prior year, so
    ``driver_year`` is whichever has the larger absolute total.
    """
    is_increase = "abs(actual_real) >= abs(prior_real)"
    yearly = yearly_totals(ledger)
    flags = flag_anomalous_years(yearly, limits).selectExpr(
        *FLAG_KEY,
        f"if({is_increase}, year, prior_year) AS driver_year",
        f"if({is_increase}, actual_real, prior_real) AS year_total",
    )
    lines = ledger.selectExpr(
        *SERIES_KEY, "year(paid_on) AS driver_year", "invoice_no", "amount"
    )
    key_counts = yearly.withColumnRenamed("year", "driver_year")
    invoices = (
        join_lookup(lines, materialize(flags), [*SERIES_KEY, "driver_year"], key_counts)
        .groupBy(*FLAG_KEY, "invoice_no")
        .agg(
            F.expr("max(driver_year) AS driver_year"),
            F.expr("max(year_total) AS year_total"),
            F.expr("count(*) AS line_count"),
            sum_or_zero("amount").alias("amount_sum"),
        )
    )
    sort_order = [F.abs("amount_sum").desc(), asc_nulls_last("invoice_no")]
    return top_n_per_group(invoices, FLAG_KEY, sort_order, count).selectExpr(
        *FLAG_KEY,
        "pos",
        "driver_year",
        "invoice_no",
        "line_count",
        "amount_sum",
        "try_divide(amount_sum, year_total) AS share",
    )
