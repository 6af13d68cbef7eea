"""Approximate aggregations using sketches that are built per task and merged in fixed memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hll_sketch_agg, month

from spendlens.operators.reports import fill_missing_category
from spendlens.operators.scopes import with_year
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize

# 2^14 registers give a standard error of about 0.8%. Small sets are stored sparsely.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def estimate_facet_cardinalities(ledger: DataFrame) -> DataFrame:
    """Count lines and estimate distinct vendors and invoices per buyer and year.

    Year 0 is the rollup across all years, computed as the union of the yearly sketches.
    """
    vendor_hash = "if(vendor IS NULL, NULL, xxhash64(vendor))"
    invoice_hash = (
        "if(vendor IS NULL OR invoice_no IS NULL, NULL, xxhash64(vendor, invoice_no))"
    )
    return (
        with_year(ledger.filter("buyer IS NOT NULL AND paid_on IS NOT NULL"))
        .selectExpr(
            "buyer", "year", f"{vendor_hash} AS vendor", f"{invoice_hash} AS invoice"
        )
        .groupBy("buyer", "year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("vendor", _HLL_LG_CONFIG_K).alias("vendors"),
            hll_sketch_agg("invoice", _HLL_LG_CONFIG_K).alias("invoices"),
        )
        .withColumn("year", expr("explode(array(year, 0))"))
        .groupBy("buyer", "year")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(vendors)) AS vendor_count"),
            expr("hll_sketch_estimate(hll_union_agg(invoices)) AS invoice_count"),
        )
    )


def estimate_amount_stats(ledger: DataFrame) -> DataFrame:
    """Estimate the amount median, p90, p99 and median absolute deviation per category and year."""
    group_key = ["category", "year"]
    valid_lines = ledger.filter("paid_on IS NOT NULL AND amount IS NOT NULL")
    lines = with_year(fill_missing_category(valid_lines)).select(*group_key, "amount")
    quantiles_sql = (
        f"percentile_approx(amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    group_stats = materialize(
        lines.groupBy(*group_key)
        .agg(expr("count(*) AS value_count"), expr(f"{quantiles_sql} AS q"))
        .selectExpr(
            *group_key,
            "value_count",
            "q[0] AS median_amount",
            "q[1] AS p90_amount",
            "q[2] AS p99_amount",
        )
    )
    mad_sql = (
        f"percentile_approx(abs(amount - median_amount), 0.5, {_QUANTILE_ACCURACY})"
    )
    return (
        join_lookup(
            lines,
            group_stats,
            group_key,
            group_stats.withColumnRenamed("value_count", "line_count"),
        )
        .groupBy(*group_stats.columns)
        .agg(expr(mad_sql).alias("mad_amount"))
    )


def find_frequent_vendors(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all vendors with at least ``min_share`` of a year's lines, and none below half of that.

    A frequent-items sketch tracking k items has an error below 3 / k of the line count, regardless
    of input order. It is sized to keep that under a quarter of ``min_share``. Sketches are merged
    by month first, so that no single task has to merge all of a year's partial sketches.
    """
    max_items_tracked = round(12 / min_share)
    yearly_sketch_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_k_sql = f"approx_top_k_estimate({yearly_sketch_sql}, {round(2 / min_share)})"
    return (
        with_year(ledger.filter("vendor IS NOT NULL AND paid_on IS NOT NULL"))
        .groupBy("year", month("paid_on"))
        .agg(
            expr("count(*) AS lines"),
            expr(f"approx_top_k_accumulate(vendor, {max_items_tracked}) AS sketch"),
        )
        .groupBy("year")
        .agg(expr("sum(lines) AS year_lines"), expr(f"{top_k_sql} AS shortlist"))
        .selectExpr(
            "year", "inline(shortlist) AS (vendor, estimated_lines)", "year_lines"
        )
        .filter(f"estimated_lines >= {0.75 * min_share} * year_lines")
    )
