"""Queries that build anomaly flags and evaluate the detection rule."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.anomalies import build_anomalies
from spendlens.operators import anomalies, anomaly_studies
from spendlens.plans.shared import (
    IS_FLAGGED_SQL,
    flags_sql,
    repaired_name_sql,
    scored_years_sql,
)
from spendlens.sources.inputs import read_input_ledger, input_path, read_input
from spendlens.storage.scratch import scratch_path


def _load_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.yearly_totals(read_input_ledger(spark, data_dir))


def anomaly_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly and flags tables, and return the anomalous years of each series.

    A series is keyed by buyer, vendor and category. A flag holds the year's total, the previous
    observed year's total, and the change as both an amount and a ratio. ``anomaly_score`` is the
    absolute ratio. The detection thresholds are defined in ``operators.anomalies.Limits``.
    """
    output_dir = scratch_path(spark, "anomalies")
    ledger_path = input_path(data_dir, "ledger_lines")
    return build_anomalies(
        spark, ledger_path, f"{output_dir}/yearly", f"{output_dir}/flags"
    ).flags


ANOMALY_FLAGS_SQL = flags_sql()


def series_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every yearly total, flagged or not, with the series' previous observed year.

    Missing years are skipped rather than zero-filled, and ``prior_year`` is the comparison year.
    A change from zero has a null ratio and is scored by its amount.
    """
    changes = anomalies.with_yoy_changes(_load_yearly_totals(spark, data_dir))
    return changes.select(*anomalies.FLAG_COLUMNS, "prior_year")


SERIES_YEARLY_CHANGES_SQL = f"""
SELECT year, buyer, vendor, category, actual_real, prior_real, yoy_real_change, yoy_real_pct,
    abs_change_real, direction, anomaly_score, prior_year
FROM ({scored_years_sql()})
"""


def series_robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' year count, median change ratio and median absolute deviation (MAD).

    These form the baseline for the anomaly rule. Medians are used because they are robust to a
    single outlier year. The median and MAD are null for a series with no change ratios.
    """
    return anomalies.series_statistics(_load_yearly_totals(spark, data_dir))


SERIES_ROBUST_STATS_SQL = f"""
SELECT buyer, vendor, category, count(*)::INT AS year_count,
    count(yoy_real_pct)::INT AS ratio_count, median(yoy_real_pct) AS median_ratio,
    mad(yoy_real_pct) AS mad_ratio
FROM ({scored_years_sql()}) GROUP BY ALL
"""


def anomaly_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each series-year was or was not flagged, with its modified z-score.

    The ``verdict`` is ``flagged`` or the first failed check, in this order: ``no_prior``,
    ``short_series``, ``no_ratio``, ``small_ratio``, ``no_spread``, ``small_z``, ``small_prior``,
    ``small_change``.
    """
    return anomalies.explain_flag_decisions(_load_yearly_totals(spark, data_dir))


ANOMALY_GATE_AUDIT_SQL = f"""
SELECT year, buyer, vendor, category, modified_zscore,
    CASE
        WHEN {IS_FLAGGED_SQL} THEN 'flagged'
        WHEN prior_real IS NULL THEN 'no_prior'
        WHEN year_count < 4 THEN 'short_series'
        WHEN yoy_real_pct IS NULL THEN 'no_ratio'
        WHEN abs(yoy_real_pct) < 0.25 THEN 'small_ratio'
        WHEN modified_zscore IS NULL THEN 'no_spread'
        WHEN abs(modified_zscore) < 3.5 THEN 'small_z'
        WHEN abs(prior_real) < 2000000 THEN 'small_prior'
        ELSE 'small_change'
    END AS verdict
FROM ({scored_years_sql()})
"""


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure flag volume over a grid of 81 threshold combinations, for tuning.

    The ratio, z-score, prior total and change thresholds each take a looser, a default and a
    stricter value. Each combination has one row with its flag, series and buyer counts and its
    total absolute change.
    """
    return anomaly_studies.sweep_limits(
        _load_yearly_totals(spark, data_dir)
    ).selectExpr(
        "CAST(min_ratio AS decimal(3, 2))",
        "CAST(min_z AS decimal(3, 2))",
        "CAST(min_prior AS bigint)",
        "CAST(min_change AS bigint)",
        "* EXCEPT (min_ratio, min_z, min_prior, min_change)",
    )


ANOMALY_THRESHOLD_SWEEP_SQL = f"""
WITH limits AS (
    SELECT [0.1, 0.25, 0.5][n % 3 + 1]::DECIMAL(3, 2) AS min_ratio,
        [2.5, 3.5, 5][n // 3 % 3 + 1]::DECIMAL(3, 2) AS min_z,
        [500000, 2000000, 10000000][n // 9 % 3 + 1]::BIGINT AS min_prior,
        [1000000, 5000000, 20000000][n // 27 + 1]::BIGINT AS min_change
    FROM range(81) AS combinations(n)
)
SELECT limits.*, count(year) AS flag_count,
    count(DISTINCT (buyer, vendor, category)) FILTER (year IS NOT NULL) AS series_count,
    count(DISTINCT buyer) AS buyer_count, coalesce(sum(abs_change_real), 0) AS abs_change_sum
FROM limits LEFT JOIN ({scored_years_sql()})
    ON year_count >= 4 AND abs(yoy_real_pct) >= min_ratio AND abs(modified_zscore) >= min_z
    AND abs(prior_real) >= min_prior AND abs_change_real >= min_change
GROUP BY ALL
"""


def anomaly_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies on year-to-date totals, so that a partial year does not look like a drop.

    Every year is truncated at the month and day of the ledger's latest payment, which is returned
    as ``cutoff``.
    """
    return anomaly_studies.flags_year_to_date(read_input_ledger(spark, data_dir))


ANOMALY_YEAR_TO_DATE_SQL = f"""
WITH last_day AS (
    SELECT strftime(max(paid_on), '%m-%d') FROM ledger_lines
), so_far AS (
    FROM ledger_lines WHERE strftime(paid_on, '%m-%d') <= (FROM last_day)
)
SELECT *, (FROM last_day) AS cutoff FROM ({flags_sql("so_far")})
"""


def anomaly_after_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies after correcting known misspellings, which would otherwise split a series.

    ``repaired_lines`` counts the corrected lines in the flagged year, and ``flagged_before``
    indicates whether the flag is also raised without the corrections.
    """
    fixes = read_input(spark, data_dir, "name_fixes")
    return anomaly_studies.flags_after_name_fixes(
        read_input_ledger(spark, data_dir), fixes
    )


ANOMALY_AFTER_NAME_REPAIR_SQL = f"""
WITH repaired AS (
    SELECT paid_on, amount, [l.buyer, l.vendor, l.category] AS stored,
        {repaired_name_sql("l.buyer")} AS buyer, {repaired_name_sql("l.vendor")} AS vendor,
        {repaired_name_sql("l.category")} AS category
    FROM ledger_lines l
), changes AS (
    SELECT year(paid_on)::INT AS year, buyer, vendor, category,
        count(*) FILTER (stored <> [buyer, vendor, category]) AS repaired_lines
    FROM repaired GROUP BY ALL
)
SELECT flags.*, repaired_lines, earlier.year IS NOT NULL AS flagged_before
FROM ({flags_sql("repaired")}) flags JOIN changes USING (year, buyer, vendor, category)
LEFT JOIN ({flags_sql()}) earlier USING (year, buyer, vendor, category)
"""


def anomaly_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies at the buyer, vendor, category and buyer-category rollup levels.

    A vendor switch nets out at the buyer level, while many small changes can add up.
    ``series_level`` identifies the grouping columns; the other dimensions are null.
    """
    return anomaly_studies.flags_by_level(read_input_ledger(spark, data_dir))


ANOMALY_ROLLUP_LEVELS_SQL = f"""
SELECT series_level, year, buyer, vendor, category,
    * EXCLUDE (series_level, year, buyer, vendor, category)
FROM (
    SELECT 'buyer' AS series_level, * FROM ({flags_sql(series="buyer")})
    UNION ALL BY NAME
    SELECT 'vendor' AS series_level, * FROM ({flags_sql(series="vendor")})
    UNION ALL BY NAME
    SELECT 'category' AS series_level, * FROM ({flags_sql(series="category")})
    UNION ALL BY NAME
    SELECT 'buyer_category' AS series_level, * FROM ({flags_sql(series="buyer, category")})
)
"""


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the anomaly rule to find when each flag first appears and whether it persists.

    The rule is rerun as of each year end in the ledger. The result has one row per series-year
    that was ever flagged, with the first and last as-of years that flagged it, the number of such
    years, and whether it is ``still_flagged``.
    """
    return anomaly_studies.backtest_flags(read_input_ledger(spark, data_dir))


ANOMALY_BACKTEST_SQL = f"""
WITH year_ends AS (
    SELECT DISTINCT year(paid_on)::INT AS as_of FROM ledger_lines
), known AS (
    FROM year_ends JOIN ledger_lines ON year(paid_on) <= as_of
)
SELECT year, buyer, vendor, category, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
    count(*)::INT AS as_of_count,
    bool_or(as_of = (SELECT max(as_of) FROM year_ends)) AS still_flagged
FROM ({flags_sql("known", "as_of, buyer, vendor, category")}) GROUP BY ALL
"""


def anomaly_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies iteratively to include those masked by larger outliers.

    Each series is rescored without its flagged years until no new flags are found or fewer than
    three changes remain. ``round_no`` is the iteration that found a flag, so standard flags have 1.
    """
    return anomaly_studies.find_masked_anomalies(_load_yearly_totals(spark, data_dir))


def series_starts_and_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-spend series that start or stop, which the anomaly rule cannot detect.

    The rule only compares years that have lines, so it misses a new vendor with high first-year
    spend. ``event`` is ``started`` or ``stopped``, ``change`` is the resulting change in spend,
    and ``is_pause`` indicates that the series has lines on both sides of the gap.
    """
    return anomaly_studies.find_series_starts_and_stops(
        read_input_ledger(spark, data_dir)
    )


SERIES_STARTS_AND_STOPS_SQL = f"""
WITH yearly AS (
    SELECT year, buyer, vendor, category, actual_real FROM ({scored_years_sql()})
), edges AS (
    SELECT *, unnest([-1, 1]) AS step FROM yearly WHERE abs(actual_real) >= 5000000
), neighbours AS (
    SELECT e.*, min(abs(y.year - e.year)) AS distance
    FROM edges e LEFT JOIN yearly y ON e.buyer = y.buyer AND e.vendor = y.vendor
        AND e.category = y.category AND sign(y.year - e.year) = step
    WHERE (e.buyer, e.year + step) IN (SELECT (buyer, year) FROM yearly) GROUP BY ALL
)
SELECT greatest(year, year + step) AS year, buyer, vendor, category,
    if(step = 1, 'stopped', 'started') AS event, -step * actual_real AS change,
    distance IS NOT NULL AS is_pause
FROM neighbours WHERE distance IS DISTINCT FROM 1
"""


def anomaly_vendor_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify flags explained by a vendor switch, so that they can be deprioritized.

    ``others_change`` is the change in the buyer's spend with all other vendors in the category
    between the flag's two years. ``offset_share`` is the fraction of the flagged change that this
    offsets, from 0 to 1.
    """
    return anomaly_studies.offset_by_other_vendors(read_input_ledger(spark, data_dir))


ANOMALY_VENDOR_SWITCHES_SQL = f"""
WITH moves AS (
    SELECT year, f.buyer, f.vendor, f.category, yoy_real_change,
        coalesce(sum(if(year(paid_on) = year, amount, -amount)), 0) AS others_change
    FROM (FROM ({scored_years_sql()}) WHERE {IS_FLAGGED_SQL}) f LEFT JOIN ledger_lines l
        ON f.buyer = l.buyer AND f.category = l.category AND f.vendor <> l.vendor
        AND year(paid_on) IN (year, prior_year)
    GROUP BY ALL
)
SELECT *, least(greatest(-others_change / yoy_real_change, 0), 1) AS offset_share FROM moves
"""
