"""Vendor concentration and year-over-year spend changes for each buyer."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from spendlens.functions.amounts import sum_or_zero
from spendlens.operators.ranking import materialize_sorted_ranges
from spendlens.operators.scopes import with_year
from spendlens.storage.scratch import materialize_for_join

PARETO_SHARE = Fraction(4, 5)


def _aggregate_vendor_spend(ledger: DataFrame) -> DataFrame:
    return (
        with_year(ledger.filter("buyer IS NOT NULL AND paid_on IS NOT NULL"))
        .groupBy("buyer", "year", "vendor")
        .agg(sum_or_zero("amount").alias("spend"))
    )


def compute_change_bridge(ledger: DataFrame) -> DataFrame:
    """Break down each buyer's yearly spend change by new, lost, growing and shrinking vendors.

    A vendor is retained if its adjacent active year matches the buyer's. Vendors are pre-aggregated
    into cohorts by adjacent years before the per-buyer window, so even the largest buyer has only a
    few rows.
    """
    vendor_window = "OVER (PARTITION BY buyer, vendor ORDER BY year)"
    buyer_window = "PARTITION BY buyer ORDER BY year"
    cohorts = (
        _aggregate_vendor_spend(ledger)
        .selectExpr(
            "*",
            f"lag(year) {vendor_window} AS seen_before",
            f"lead(year) {vendor_window} AS seen_after",
            f"spend - lag(spend) {vendor_window} AS change",
        )
        .groupBy("buyer", "year", "seen_before", "seen_after")
        .agg(
            expr("sum(spend) AS spend"),
            expr("sum(greatest(change, 0)) AS growth"),
            expr("sum(least(change, 0)) AS decline"),
        )
    )
    yearly_totals = (
        cohorts.selectExpr(
            "*",
            f"max(year) OVER ({buyer_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
            "AS prior_year",
            f"min(year) OVER ({buyer_window} RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) "
            "AS next_year",
        )
        .groupBy("buyer", "year", "prior_year")
        .agg(
            expr("sum(spend) AS total"),
            expr("sum(if(seen_before = prior_year, 0, spend)) AS new_change"),
            expr("sum(if(seen_after = next_year, 0, 0 - spend)) AS lost_next"),
            expr("sum(if(seen_before = prior_year, growth, 0)) AS growth"),
            expr("sum(if(seen_before = prior_year, decline, 0)) AS decline"),
        )
    )
    return yearly_totals.selectExpr(
        "buyer",
        "year",
        "prior_year",
        "total",
        f"lag(total) OVER ({buyer_window}) AS prior_total",
        "new_change",
        f"lag(lost_next) OVER ({buyer_window}) AS lost_change",
        "growth",
        "decline",
    ).filter("prior_year IS NOT NULL")


def compute_vendor_concentration(ledger: DataFrame) -> DataFrame:
    """Compute the top vendor's share, Herfindahl index and ``vendors_for_80`` per buyer and year.

    Only vendors with positive net spend are included. They are sorted into range partitions, and a
    per-vendor running total is computed only in the partition where cumulative spend reaches 80%.
    """
    group_cols = ["buyer", "year"]
    vendor_spend = _aggregate_vendor_spend(ledger.filter("vendor IS NOT NULL")).filter(
        "spend > 0"
    )
    sorted_vendors = materialize_sorted_ranges(
        vendor_spend, [*group_cols, desc("spend"), "vendor"]
    )

    def is_below_pareto_share(cumulative_spend: str) -> str:
        return f"({cumulative_spend}) * {PARETO_SHARE.denominator} < total * {PARETO_SHARE.numerator}"

    group_window = "OVER (PARTITION BY buyer, year)"
    preceding_window = "PARTITION BY buyer, year ORDER BY {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cutoff_ranges = (
        sorted_vendors.groupBy(*group_cols, "_range")
        .agg(
            expr("count(*) AS vendors"),
            expr("sum(spend) AS spent"),
            expr("sum(spend * spend) AS squares"),
            expr("min(struct(_serial, vendor, spend)) AS top"),
        )
        .selectExpr(
            *group_cols,
            "_range",
            f"sum(vendors) {group_window} AS vendor_count",
            f"sum(spent) {group_window} AS total",
            f"sum(squares) {group_window} AS squares",
            f"min(top) {group_window} AS top",
            f"nvl(sum(vendors) OVER ({preceding_window.format('_range')}), 0) AS vendors_before",
            f"nvl(sum(spent) OVER ({preceding_window.format('_range')}), 0) AS spent_before",
        )
        .filter(is_below_pareto_share("spent_before"))
        .selectExpr("*", f"max(_range) {group_window} AS deciding")
        .filter("_range = deciding")
    )
    return (
        sorted_vendors.join(
            materialize_for_join(cutoff_ranges), [*group_cols, "_range"]
        )
        .selectExpr(
            "*",
            f"nvl(sum(spend) OVER ({preceding_window.format('_serial')}), 0) AS spent_here",
        )
        .filter(is_below_pareto_share("spent_before + spent_here"))
        .groupBy(
            *group_cols, "vendor_count", "total", "squares", "top", "vendors_before"
        )
        .agg(expr("count(*) AS vendors_here"))
        .selectExpr(
            *group_cols,
            "vendor_count",
            "total AS spend",
            "top.vendor AS top_vendor",
            "top.spend / total AS top_share",
            "least(squares / total / total, 1) AS hhi",
            "vendors_before + vendors_here AS vendors_for_80",
        )
    )
