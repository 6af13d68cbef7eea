"""Explorer queries: lines, totals and facet counts filtered by year, buyer, vendor and category.

``views`` has the columns of the ``explorer_views`` input.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc_nulls_last,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    when,
)

from spendlens.functions.amounts import rollup_signed_sums, signed_sums
from spendlens.functions.formatting import format_amount, format_extra
from spendlens.operators.names import repair_names
from spendlens.operators.paging import with_page_offsets, get_page_lines
from spendlens.operators.ranking import number_rows
from spendlens.operators.scopes import aggregate_views, with_year
from spendlens.schema import FIELDS, NAME_FIELDS, PAID_SPAN
from spendlens.storage.scratch import materialize

PAGE_SIZE = 50
CUBE_GROUPS_PER_TASK = 50_000

_FILTER_FIELDS = ["vendor", "buyer", "category", "year"]


def _total_exprs(over_clause: str = "") -> list[str]:
    """Build SQL to total ``signed_sums``, with credits as absolute values and null sums as 0."""
    return [
        f"sum(row_count) {over_clause} AS row_count",
        f"nvl(sum(total_sum) {over_clause}, 0) AS sum_total",
        f"nvl(sum(positive_sum) {over_clause}, 0) AS sum_pos",
        f"abs(nvl(sum(negative_sum) {over_clause}, 0)) AS sum_neg",
    ]


def _order_within_day() -> list[Column]:
    return [asc_nulls_last(field) for field in FIELDS if field != "paid_on"]


def get_explorer_pages(
    ledger: DataFrame, views: DataFrame, then_by: Sequence[str] = ()
) -> DataFrame:
    """Return each view's page of lines, newest first, with the count and totals of its full scope.

    All ledger columns are preserved, and ``then_by`` columns break ties between lines with equal
    fields. An empty page is returned as one row with ``pos`` 0 and the totals.
    """
    views = views.selectExpr(
        "view_id",
        "greatest(page, 1) AS page",
        f"greatest(nvl(page_size, {PAGE_SIZE}), 1) AS page_size",
        *(f"{name} AS want_{name}" for name in _FILTER_FIELDS),
    )
    core_columns = [name for name in (*FIELDS, PAID_SPAN) if name in ledger.columns]
    passthrough_columns = (
        ["_others.*"] if len(ledger.columns) > len(core_columns) else []
    )
    if passthrough_columns:
        ledger = ledger.selectExpr(
            *core_columns, f"struct(* EXCEPT ({', '.join(core_columns)})) AS _others"
        )
    sort_order = [*_order_within_day(), *(f"_others.{name}" for name in then_by)]

    # Add a zero-count placeholder row per view to represent its page if that page is empty.
    daily_totals = aggregate_views(
        with_year(ledger), views, ["paid_on"], signed_sums()
    ).unionByName(views.selectExpr("*", "0L AS row_count"), allowMissingColumns=True)
    over_clause = "OVER (PARTITION BY view_id)"
    daily_totals = materialize(
        with_page_offsets(daily_totals)
        .selectExpr(
            "* EXCEPT (total_sum, positive_sum, negative_sum)",
            f"struct({', '.join(_total_exprs(over_clause))}) AS totals",
            f"row_count = 0 AND NOT max(on_page) {over_clause} AS is_empty_page",
        )
        .filter("on_page OR is_empty_page")
    )
    empty_pages = daily_totals.filter("is_empty_page").selectExpr(
        "view_id", "0 AS pos", "page_size", "totals"
    )
    return (
        get_page_lines(ledger, daily_totals, sort_order)
        .unionByName(empty_pages, allowMissingColumns=True)
        .selectExpr(
            "view_id",
            "pos",
            *FIELDS,
            *passthrough_columns,
            "totals.row_count",
            "(totals.row_count + page_size - 1) div page_size AS page_count",
            "totals.sum_total",
            "totals.sum_pos",
            "totals.sum_neg",
        )
    )


def select_ledger_fields(ledger: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the six ledger fields and ``extra_columns``, keeping ``PAID_SPAN`` to prune months."""
    return ledger.select(
        *FIELDS, *{PAID_SPAN}.intersection(ledger.columns), *extra_columns
    )


def get_formatted_pages(
    ledger: DataFrame, views: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Format ``get_explorer_pages`` output with repaired names, whole amounts and extra columns.

    Filters, totals and sorting use the stored values, so only the lines on a page are repaired.
    """
    extra_text = format_extra("extra") if "extra" in ledger.columns else lit("")
    lines = select_ledger_fields(ledger, extra_text.alias("extra_text"))
    pages = materialize(get_explorer_pages(lines, views, then_by=["extra_text"]))
    return repair_names(pages, fixes, NAME_FIELDS).select(
        "view_id",
        "pos",
        "paid_on",
        *NAME_FIELDS,
        "invoice_no",
        when(col("pos") > 0, format_amount("amount")).alias("amount_text"),
        "extra_text",
        "row_count",
        format_amount("sum_total").alias("total_text"),
        format_amount("sum_pos").alias("positive_text"),
        format_amount("sum_neg").alias("negative_text"),
    )


def compute_facet_counts(
    ledger: DataFrame, views: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Count each view's lines per buyer, vendor and category, with labels like ``Name (12.345)``.

    Each facet ignores its own filter, so it shows counts for the alternative values. Lines are
    pre-aggregated by the filter columns, so only those counts fan out to the views.
    """
    facets = views.select(
        "*", posexplode(lit(NAME_FIELDS)).alias("place", "facet")
    ).selectExpr(
        "view_id",
        "place",
        "facet",
        *(
            f"if(facet = '{name}', NULL, {name}) AS want_{name}"
            for name in _FILTER_FIELDS
        ),
    )
    counts = aggregate_views(
        with_year(ledger).groupBy(*_FILTER_FIELDS).agg(expr("count(*) AS line_count")),
        facets,
        [expr(f"elt(place + 1, {', '.join(NAME_FIELDS)}) AS facet_value")],
        [expr("sum(line_count) AS row_count")],
        settings=["place"],
    ).select("view_id", "facet", "facet_value", "row_count")
    numbered = number_rows(counts.dropna(), ["view_id", "facet"], ["facet_value"])
    repaired = repair_names(
        numbered.selectExpr("*", "facet_value AS shown"), fixes, ["shown"]
    )
    label = concat("shown", lit(" ("), format_amount("row_count"), lit(")"))
    return repaired.select(
        "view_id", "facet", "facet_value", "pos", "row_count", label.alias("label")
    )


def _expand_filter_subsets(
    groups: DataFrame, filter_columns: Sequence[str]
) -> DataFrame:
    """Explode each group into one row per subset of its non-null filters, nulling the rest."""
    for name in filter_columns:
        groups = (
            groups.withColumn("is_set", explode(lit([True, False])))
            .filter(f"NOT is_set OR {name} IS NOT NULL")
            .withColumn(name, expr(f"if(is_set, {name}, NULL)"))
        )
    return groups.drop("is_set")


def build_totals_cube(ledger: DataFrame) -> DataFrame:
    """Compute explorer totals for every filter combination that has matching lines.

    ``filter_mask`` uses bit values 8, 4, 2 and 1 for year, buyer, vendor and category. Lines are
    pre-aggregated at the finest grain, so only those groups are expanded 16x.

    Spark sizes tasks by their input, not by the exploded output, so the groups are counted and
    hash-partitioned into about ``CUBE_GROUPS_PER_TASK`` per partition. Each partition is aggregated
    locally, so a hot key sends only one row per partition and year to the final aggregation.
    """
    spark = ledger.sparkSession
    filter_columns = ["year", *NAME_FIELDS]
    base_groups = materialize(
        with_year(ledger).groupBy(*filter_columns).agg(*signed_sums())
    )
    num_partitions = max(
        ceil(base_groups.count() / CUBE_GROUPS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    placeholder_row = spark.range(0, 1, numPartitions=1).selectExpr("0L AS row_count")
    partitioned = (
        base_groups.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("slice", pmod(F.hash(*filter_columns), num_partitions))
        .repartitionById(num_partitions, "slice")
    )
    partial_totals = (
        _expand_filter_subsets(partitioned, NAME_FIELDS)
        .groupBy("slice", *filter_columns)
        .agg(*rollup_signed_sums())
        .repartition(num_partitions, *NAME_FIELDS)
    )
    mask_sql = " + ".join(
        f"if({name} IS NULL, 0, {8 >> index})"
        for index, name in enumerate(filter_columns)
    )
    return (
        _expand_filter_subsets(partial_totals, ["year"])
        .groupBy(*filter_columns)
        .agg(*map(expr, _total_exprs()))
        .selectExpr(f"{mask_sql} AS filter_mask", "*")
    )


def paginate_ledger(
    ledger: DataFrame, fixes: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the full ledger, newest first, with names and amounts formatted for display."""
    newest_first = [desc_nulls_last("paid_on"), *_order_within_day()]
    numbered = number_rows(
        ledger.select(*FIELDS), [], newest_first, largest_group=ledger.count()
    )
    return repair_names(numbered, fixes, NAME_FIELDS).select(
        expr(f"(pos - 1) div {page_size} + 1 AS page"),
        expr(f"int((pos - 1) % {page_size} + 1) AS pos"),
        "paid_on",
        *NAME_FIELDS,
        "invoice_no",
        format_amount("amount").alias("amount_text"),
    )
