"""Approximate and machine learning queries, tested against error bounds rather than exact rows."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.models.categories import fill_categories
from spendlens.models.forecast import forecast_series
from spendlens.models.outliers import find_outlier_lines
from spendlens.models.peers import assign_peer_groups
from spendlens.models.vendors import resolve_vendors
from spendlens.operators import estimates
from spendlens.operators.anomalies import yearly_totals
from spendlens.sources.inputs import read_input_ledger, read_input

HELD_OUT_YEAR = 2025
FORECAST_YEAR = 2024


def approx_facet_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendor and invoice counts per buyer, to size facets and drill-downs.

    Each buyer has one row per year, plus a rollup row with year 0 for all years. The line count is
    exact, and the estimates are typically within 1%.
    """
    return estimates.estimate_facet_cardinalities(read_input_ledger(spark, data_dir))


def approx_category_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, spread and upper percentiles of line amounts per category and year.

    These form a baseline for individual lines. The median, the 90th and 99th percentiles and the
    median absolute deviation (MAD) each have a rank error of at most 0.1%.
    """
    return estimates.estimate_amount_stats(read_input_ledger(spark, data_dir))


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most frequent vendors, as a shortlist for the vendor facet.

    The result includes every vendor with at least 0.2% of the year's lines and none with less than
    0.1%. Estimated counts are accurate to within 0.1% of the year's line count.
    """
    return estimates.find_frequent_vendors(read_input_ledger(spark, data_dir))


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category, with a confidence score, for uncategorized lines.

    Reports show such lines as ``(empty)`` and the anomaly rule skips them. Lines from
    ``HELD_OUT_YEAR`` are excluded from training and also scored, and the holdout accuracy is
    logged.
    """
    predictions, _ = fill_categories(read_input_ledger(spark, data_dir), HELD_OUT_YEAR)
    return predictions


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' total for ``FORECAST_YEAR``, with an 80% prediction interval.

    A series needs four earlier yearly totals. Training excludes the forecast year and later years
    to avoid data leakage, so the actual total, ``actual_real``, can be used for evaluation.
    """
    return forecast_series(
        yearly_totals(read_input_ledger(spark, data_dir)), FORECAST_YEAR
    )


def buyer_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into six groups with similar purchasing patterns, for peer comparison.

    Each buyer with at least 50 lines is represented by its share of lines per category. Its
    ``distance`` from the cluster centroid measures how typical it is of the group.
    """
    return assign_peer_groups(read_input_ledger(spark, data_dir))


def vendor_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor name variant to its canonical name.

    Variants are merged if they differ only in case, whitespace or encoding, if one is a corrupted
    form of the other, or if ``name_fixes`` links them. ``matched_by`` identifies the matching rule
    that led to the ``canonical_name``.
    """
    return resolve_vendors(
        read_input_ledger(spark, data_dir), read_input(spark, data_dir, "name_fixes")
    )


def line_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with outlier amounts for their buyer, vendor and category, most extreme first.

    This detects data entry errors and one-off payments that yearly totals hide. Each line includes
    the ``usual_amount``, the sample size for that baseline, and its distance from the baseline in
    standard deviations.
    """
    return find_outlier_lines(read_input_ledger(spark, data_dir))
