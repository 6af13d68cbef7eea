"""Forecast a series' next yearly total, with a prediction interval.

Spending series have drift, one-year spikes and occasional level shifts, so an average performs
poorly. Past totals are adjusted by the ledger's median growth rate, and the forecast is their
recency-weighted medoid. The interval is conformal: its width is calibrated on the errors from
backtesting this rule on the last known year of series with similar volatility.
"""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from spendlens.operators.anomalies import SERIES_KEY
from spendlens.storage.scratch import materialize

MIN_HISTORY = 4
# The weight of a total relative to the next, more recent one.
RECENCY_DECAY = 0.7
# A series' steadiness class is the number of these thresholds that its past error is below.
VOLATILITY_THRESHOLDS = (0.05, 0.1, 0.2, 0.4)
# Cap on the symmetric error used to size an interval. An error of 1 would make it infinite.
MAX_INTERVAL_ERROR = 0.99

# Bins per unit. Quantiles come from a histogram so that they do not depend on partitioning.
_HISTOGRAM_RESOLUTION = 1000
# Pseudo-count of pooled errors added to each class, so small classes shrink towards the pooled data.
_PRIOR_ERRORS = 30


def _symmetric_error(left: str, right: str) -> str:
    """Return SQL for the symmetric error of two totals, from 0 to 1."""
    return f"nvl(try_divide(abs({left} - {right}), abs({left}) + abs({right})), 0)"


def _with_forecast(histories: DataFrame, growth_factor: float) -> DataFrame:
    """Add the ``forecast`` of ``history`` for ``target_year``, and the series' ``steadiness``."""
    adjusted_history_sql = f"""transform(reverse(history), (past, age) -> struct(
        past.total * pow({growth_factor}D, target_year - past.year) AS total, pow({RECENCY_DECAY}, age) AS weight
    ))"""
    medoid_sql = f"""array_min(transform(grown, candidate -> struct(
        aggregate(grown, 0D, (sum, g) -> sum + g.weight * {_symmetric_error("candidate.total", "g.total")})
            / aggregate(grown, 0D, (sum, g) -> sum + g.weight) AS error,
        candidate.total AS total
    )))"""
    steadiness_sql = " + ".join(
        f"int(best.error < {threshold})" for threshold in VOLATILITY_THRESHOLDS
    )
    return (
        histories.withColumn("grown", expr(adjusted_history_sql))
        .withColumn("best", expr(medoid_sql))
        .selectExpr("*", "best.total AS forecast", f"{steadiness_sql} AS steadiness")
        .drop("grown", "best")
    )


def _build_histograms(df: DataFrame) -> dict[int, list[tuple[float, int]]]:
    """Collect a histogram of ``value`` (-1 to 1) per ``class``, which must have low cardinality."""
    bin_counts = df.groupBy(
        "class", expr(f"round(value * {_HISTOGRAM_RESOLUTION}) AS step")
    ).count()
    histograms = defaultdict(list)
    for class_id, bin_index, count in bin_counts.collect():
        histograms[class_id].append((bin_index / _HISTOGRAM_RESOLUTION, count))
    return histograms


def _quantile(
    histogram: list[tuple[float, float]], probability: float, default: float
) -> float:
    bins = sorted(histogram)
    target_count = probability * sum(count for _, count in bins)
    cumulative_counts = accumulate(count for _, count in bins)
    return next(
        (
            value
            for (value, _), total in zip(bins, cumulative_counts)
            if total >= target_count
        ),
        default,
    )


def _error_to_ratio(error: float, max_error: float) -> float:
    """Convert a symmetric error, clipped to +/- ``max_error``, to the ratio of the two totals."""
    error = max(-max_error, min(error, max_error))
    return (1 + error) / (1 - error)


def _median_yoy_change(histories: DataFrame) -> float:
    """Return the median year-over-year change, as a signed symmetric error."""
    yoy_changes = (
        histories.selectExpr(
            "inline(arrays_zip(history, slice(history, 2, size(history)))) AS (old, new)"
        )
        .filter("new.year = old.year + 1 AND old.total > 0 AND new.total > 0")
        .selectExpr(
            "0 AS class", "(new.total - old.total) / (new.total + old.total) AS value"
        )
    )
    return _quantile(_build_histograms(yoy_changes)[0], 0.5, default=0)


def _interval_errors(
    histories: DataFrame, growth_factor: float, coverage: float
) -> list[float]:
    """Backtest the latest totals and return the ``coverage`` error quantile per steadiness class."""
    calibration_set = histories.selectExpr(
        "slice(history, 1, size(history) - 1) AS history",
        "element_at(history, -1).year AS target_year",
        "element_at(history, -1).total AS actual",
    )
    histograms = _build_histograms(
        _with_forecast(calibration_set, growth_factor).selectExpr(
            "steadiness AS class", f"{_symmetric_error('forecast', 'actual')} AS value"
        )
    )
    pooled_bins = [
        error_bin for histogram in histograms.values() for error_bin in histogram
    ]
    total_count = sum(count for _, count in pooled_bins)
    prior = [
        (error, count * _PRIOR_ERRORS / total_count) for error, count in pooled_bins
    ]
    classes = range(len(VOLATILITY_THRESHOLDS) + 1)
    return [
        _quantile(histograms[steadiness] + prior, coverage, default=1)
        for steadiness in classes
    ]


def forecast_series(
    yearly: DataFrame,
    year: int,
    coverage: float = 0.8,
    widest_error: float = MAX_INTERVAL_ERROR,
) -> DataFrame:
    """Forecast ``year`` for each series with enough history, using earlier years only.

    ``actual_real`` is that year's actual total, for comparison, and null if the series has none.
    Totals that change sign have an error of 1, which no finite interval covers. ``widest_error``
    caps the interval width; the default corresponds to a factor of 199 in either direction.
    """
    if not 0 <= widest_error < 1:
        raise ValueError("widest_error must be at least 0 and below 1")
    history_entry_sql = f"if(year < {year}, struct(year, actual_real AS total), NULL)"
    histories = materialize(
        yearly.filter(f"year <= {year} AND actual_real IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            expr(f"sort_array(collect_list({history_entry_sql})) AS history"),
            expr(f"max(if(year = {year}, actual_real, NULL)) AS actual_real"),
        )
        .filter(f"size(history) >= {MIN_HISTORY}")
    )
    growth_factor = _error_to_ratio(_median_yoy_change(histories), widest_error)
    errors = _interval_errors(histories, growth_factor, coverage)
    interval_factors = [_error_to_ratio(error, widest_error) for error in errors]
    return (
        _with_forecast(histories.withColumn("target_year", lit(year)), growth_factor)
        .withColumn("factor", get(lit(interval_factors), "steadiness"))
        .selectExpr(
            *SERIES_KEY,
            "size(history) AS history_years",
            "element_at(history, -1).total AS last_total",
            "actual_real",
            "forecast",
            "least(forecast / factor, forecast * factor) AS lower_bound",
            "greatest(forecast / factor, forecast * factor) AS upper_bound",
        )
    )
