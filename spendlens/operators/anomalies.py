"""Detect anomalous year-over-year changes in spending series.

A series is one buyer, vendor and category. A year is flagged when its change from the previous
observed year is large in absolute and relative terms, and an outlier for that series by the modified
z-score of Iglewicz and Hoaglin (1993). Totals are plain sums, not adjusted for inflation.

Lines are aggregated to yearly totals first, so a window partition holds one row per calendar year,
however many lines the series has.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, try_divide, when

from spendlens.operators.scopes import with_year
from spendlens.schema import NAME_FIELDS

SERIES_KEY = NAME_FIELDS
FLAG_KEY = ["year", *SERIES_KEY]
YEARLY_COLUMNS = [*FLAG_KEY, "actual_real"]
FLAG_COLUMNS = [
    *YEARLY_COLUMNS,
    "prior_real",
    "yoy_real_change",
    "yoy_real_pct",
    "abs_change_real",
    "direction",
    "anomaly_score",
]

# The standard normal's upper quartile, which converts median absolute deviations (MAD) to z-scores.
Z_SCALE = 0.6745
# The change ratio is null when the prior total is closer to zero than this.
PRIOR_EPSILON = 0.000001


@dataclass(frozen=True)
class Limits:
    """Inclusive thresholds that a series-year must meet to be flagged."""

    min_years: int = 4
    min_ratio: float = 0.25
    min_z: float = 3.5
    min_prior: float = 2_000_000
    min_change: float = 5_000_000

    def is_large(self) -> Column:
        """Return whether a ``with_yoy_changes`` row meets the ratio, prior and change thresholds."""
        return (
            (F.abs("yoy_real_pct") >= self.min_ratio)
            & (F.abs("prior_real") >= self.min_prior)
            & (F.abs("yoy_real_change") >= self.min_change)
        )


def yearly_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate net amount and ``line_count`` per series and year, skipping null dates and names."""
    return (
        with_year(
            ledger.filter(
                " AND ".join(f"{c} IS NOT NULL" for c in ["paid_on", *SERIES_KEY])
            )
        )
        .groupBy(*FLAG_KEY)
        .agg(expr("sum(amount) AS actual_real"), expr("count(*) AS line_count"))
    )


def with_yoy_changes(
    yearly: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compare each yearly total with that of the series' previous observed year, across gaps."""
    year_window = f"OVER (PARTITION BY {', '.join(series_key)} ORDER BY year)"
    return (
        yearly.selectExpr(
            "*",
            f"lag(year) {year_window} AS prior_year",
            f"lag(actual_real) {year_window} AS prior_real",
        )
        .selectExpr("*", "actual_real - prior_real AS yoy_real_change")
        .selectExpr(
            "*",
            f"if(abs(prior_real) < {PRIOR_EPSILON}, NULL, yoy_real_change / abs(prior_real)) "
            "AS yoy_real_pct",
            "abs(yoy_real_change) AS abs_change_real",
            "CASE signum(yoy_real_change) WHEN 1 THEN 'increase' WHEN -1 THEN 'decrease' "
            "ELSE 'flat' END AS direction",
        )
        .selectExpr(
            "*", "coalesce(abs(yoy_real_pct), abs_change_real) AS anomaly_score"
        )
    )


def modified_zscore(ratio: Column, median: Column, mad: Column) -> Column:
    """Return a ratio's modified z-score, or null if the series' MAD is zero."""
    return try_divide(Z_SCALE * (ratio - median), mad)


def with_statistics(
    changes: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the series' length, the count, median and MAD of its ratios, and each year's z-score."""
    series_window = Window.partitionBy(*series_key)
    ratio = col("yoy_real_pct")
    median = col("median_ratio")
    return (
        changes.withColumns(
            {
                "year_count": count("*").over(series_window),
                "ratio_count": count(ratio).over(series_window),
                "median_ratio": F.median(ratio).over(series_window),
            }
        )
        .withColumn("mad_ratio", F.median(F.abs(ratio - median)).over(series_window))
        .withColumn("modified_zscore", modified_zscore(ratio, median, col("mad_ratio")))
    )


def filter_candidate_series(
    yearly: DataFrame, limits: Limits, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Keep all years of the series that are long enough and have a change that ``is_large``.

    Few series qualify, so filtering first avoids computing expensive medians for the rest.
    """
    series_window = f"OVER (PARTITION BY {', '.join(series_key)})"
    return (
        with_yoy_changes(yearly, series_key)
        .withColumn("is_large", limits.is_large())
        .selectExpr(
            "*",
            f"count(*) {series_window} >= {limits.min_years} AND max(is_large) {series_window} "
            "AS _flaggable",
        )
        .filter("_flaggable")
        .drop("_flaggable")
    )


def flag_anomalous_years(
    yearly: DataFrame, limits: Limits = Limits(), series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the yearly totals that meet every threshold, with their changes and statistics."""
    scored = with_statistics(
        filter_candidate_series(yearly, limits, series_key), series_key
    )
    return scored.filter(col("is_large") & (F.abs("modified_zscore") >= limits.min_z))


def find_anomalies(ledger: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return a ledger's flagged series-years, using two shuffles and no join."""
    return flag_anomalous_years(yearly_totals(ledger), limits).select(*FLAG_COLUMNS)


def series_statistics(yearly: DataFrame) -> DataFrame:
    """Return one row per series with summary statistics of its year-over-year changes."""
    first_years = with_statistics(with_yoy_changes(yearly)).filter("prior_year IS NULL")
    return first_years.selectExpr(
        *SERIES_KEY, "int(year_count)", "int(ratio_count)", "median_ratio", "mad_ratio"
    )


def explain_flag_decisions(yearly: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return each series-year's z-score and the first check that it fails, or ``flagged``."""
    verdict = (
        when(isnull("prior_real"), "no_prior")
        .when(col("year_count") < limits.min_years, "short_series")
        .when(isnull("yoy_real_pct"), "no_ratio")
        .when(F.abs("yoy_real_pct") < limits.min_ratio, "small_ratio")
        .when(isnull("modified_zscore"), "no_spread")
        .when(F.abs("modified_zscore") < limits.min_z, "small_z")
        .when(F.abs("prior_real") < limits.min_prior, "small_prior")
        .when(F.abs("yoy_real_change") < limits.min_change, "small_change")
        .otherwise("flagged")
    )
    scored = with_statistics(with_yoy_changes(yearly))
    return scored.select(*FLAG_KEY, "modified_zscore", verdict.alias("verdict"))
