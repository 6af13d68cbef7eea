"""Sensitivity analyses and robustness checks for the anomaly detection rule."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spendlens.functions.arrays import let, sorted_abs_deviations, sorted_median
from spendlens.operators.anomalies import (
    FLAG_COLUMNS,
    FLAG_KEY,
    SERIES_KEY,
    YEARLY_COLUMNS,
    Limits,
    find_anomalies,
    filter_candidate_series,
    flag_anomalous_years,
    modified_zscore,
    yearly_totals,
)
from spendlens.operators.names import repair_names
from spendlens.operators.scopes import with_year
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize, materialize_for_join

SWEEP_GRID = {
    "min_ratio": (0.1, 0.25, 0.5),
    "min_z": (2.5, 3.5, 5.0),
    "min_prior": (500_000, 2_000_000, 10_000_000),
    "min_change": (1_000_000, 5_000_000, 20_000_000),
}
ROLLUP_LEVELS = (["buyer"], ["vendor"], ["category"], ["buyer", "category"])

# The column to which each threshold applies.
_COLUMN_BY_LIMIT = {
    "min_ratio": "yoy_real_pct",
    "min_z": "modified_zscore",
    "min_prior": "prior_real",
    "min_change": "yoy_real_change",
}
_MIN_RATIOS_FOR_OUTLIER_REMOVAL = 3
_CHANGE_STRUCT_SQL = (
    "if(yoy_real_pct IS NULL, NULL, struct(yoy_real_pct AS ratio, year, is_large))"
)


def sweep_limits(
    yearly: DataFrame, param_grid: Mapping[str, Sequence[float]] = SWEEP_GRID
) -> DataFrame:
    """Count the flags, series and buyers for every combination of the four thresholds.

    Series are scored once, with the lowest thresholds, and each flag is then exploded into the
    combinations that it meets.
    """
    limit_names = list(_COLUMN_BY_LIMIT)
    flags = flag_anomalous_years(
        yearly, Limits(**{name: min(param_grid[name]) for name in limit_names})
    )
    grid = yearly.sparkSession.range(0, 1, numPartitions=1).drop("id")
    for name, column in _COLUMN_BY_LIMIT.items():
        threshold = explode(lit(sorted(set(param_grid[name]))))
        flags = flags.withColumn(name, threshold).filter(f"abs({column}) >= {name}")
        grid = grid.withColumn(name, threshold)
    per_buyer = flags.groupBy(*limit_names, "buyer").agg(
        expr("count(*) AS flag_count"),
        expr("count(DISTINCT vendor, category) AS series_count"),
        expr("sum(abs_change_real) AS abs_change_sum"),
    )
    counts = per_buyer.groupBy(*limit_names).agg(
        expr("sum(flag_count) AS flag_count"),
        expr("sum(series_count) AS series_count"),
        expr("count(*) AS buyer_count"),
        expr("sum(abs_change_sum) AS abs_change_sum"),
    )
    return grid.join(counts, limit_names, "left").fillna(0)


def flags_year_to_date(ledger: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Flag year-to-date totals, using the month and day of the latest payment as the ``cutoff``.

    This prevents an incomplete final year from looking like a drop.
    """
    cutoff = (
        ledger.selectExpr("date_format(max(paid_on), 'MM-dd')").first()[0] or "00-00"
    )
    ytd_lines = ledger.filter(
        f"month(paid_on) * 100 + day(paid_on) <= {int(cutoff.replace('-', ''))}"
    )
    return find_anomalies(ytd_lines, limits).withColumn("cutoff", lit(cutoff))


def flags_after_name_fixes(
    ledger: DataFrame, fixes: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return the flags after correcting known misspellings, and whether each was ``flagged_before``.

    Names are repaired on the yearly totals, which gives the same sums as repairing every line.
    """
    yearly = materialize(yearly_totals(ledger))
    key_struct = struct(*SERIES_KEY)
    repaired_totals = (
        repair_names(yearly.withColumn("as_stored", key_struct), fixes, SERIES_KEY)
        .withColumn("repaired", key_struct != col("as_stored"))
        .groupBy(*FLAG_KEY)
        .agg(
            expr("sum(actual_real) AS actual_real"),
            expr("sum(if(repaired, line_count, 0)) AS repaired_lines"),
        )
    )
    original_flags = flag_anomalous_years(yearly, limits).selectExpr(
        *FLAG_KEY, "true AS flagged_before"
    )
    return (
        flag_anomalous_years(repaired_totals, limits)
        .join(original_flags, FLAG_KEY, "left")
        .selectExpr(
            *FLAG_COLUMNS,
            "repaired_lines",
            "nvl(flagged_before, false) AS flagged_before",
        )
    )


def flags_by_level(
    ledger: DataFrame,
    limits: Limits = Limits(),
    levels: Sequence[Sequence[str]] = ROLLUP_LEVELS,
) -> DataFrame:
    """Flag anomalies at coarser rollup levels, such as per buyer, where vendor switches cancel out."""

    def build_level_sql(level: Sequence[str]) -> str:
        not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in level)
        key_exprs = (name if name in level else "string(NULL)" for name in SERIES_KEY)
        return ", ".join([f"if({not_null_sql}, '{'_'.join(level)}', NULL)", *key_exprs])

    series_key = ["series_level", *SERIES_KEY]
    stack_sql = f"stack({len(levels)}, {', '.join(map(build_level_sql, levels))}) AS ({', '.join(series_key)})"
    yearly = (
        with_year(ledger.filter("paid_on IS NOT NULL"))
        .selectExpr("year", "amount", stack_sql)
        .filter("series_level IS NOT NULL")
        .groupBy("year", *series_key)
        .agg(expr("sum(amount) AS actual_real"))
    )
    return flag_anomalous_years(yearly, limits, series_key).select(
        "series_level", *FLAG_COLUMNS
    )


def find_series_starts_and_stops(
    ledger: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Find series that start or stop with at least ``min_change``, which ratios cannot detect.

    A series has ``started`` in a year if it had no line the year before, and ``stopped`` in the
    year after its lines end. Either only counts if the buyer has other series in the empty year,
    because otherwise that year is more likely missing from the ledger.
    """
    yearly = materialize(yearly_totals(ledger))
    join_key = ["buyer", "empty_year"]
    buyer_years = materialize_for_join(
        yearly.withColumnRenamed("year", "empty_year")
        .groupBy(*join_key)
        .agg(expr("sum(line_count) AS line_count"))
    )
    year_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY year)"
    candidate_events = (
        yearly.selectExpr(
            "*",
            f"lag(year) {year_window} AS before",
            f"lead(year) {year_window} AS after",
        )
        .filter(F.abs("actual_real") >= limits.min_change)
        .selectExpr(
            *SERIES_KEY,
            """stack(2,
                'started', year, year - 1, before, actual_real,
                'stopped', year + 1, year + 1, after, -actual_real
            ) AS (event, year, empty_year, nearest_year, change)""",
        )
        .filter("NOT nearest_year <=> empty_year")
    )
    events = join_lookup(candidate_events, buyer_years, join_key, key_sizes=buyer_years)
    return events.selectExpr(
        *FLAG_KEY, "event", "change", "nearest_year IS NOT NULL AS is_pause"
    )


def offset_by_other_vendors(ledger: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """For each flag, compute the same-period change for the buyer's other vendors in the category.

    ``offset_share`` is the fraction of the flagged change that they offset, from 0 to 1. Near 1 the
    buyer has switched vendors rather than changed its total spend.
    """
    yearly = materialize(yearly_totals(ledger).select(*YEARLY_COLUMNS))
    flags = materialize(
        flag_anomalous_years(yearly, limits).select(*FLAG_COLUMNS, "prior_year")
    )
    join_key = ["buyer", "category", "market_year"]
    comparison_years = flags.selectExpr(
        *FLAG_KEY,
        "yoy_real_change",
        "stack(2, year, 1, prior_year, -1) AS (market_year, sign)",
    )
    category_totals = (
        yearly.withColumnRenamed("year", "market_year")
        .groupBy(*join_key)
        .agg(expr("sum(actual_real) AS market_total"))
    )
    offset_share_sql = "0 - others_change / yoy_real_change"
    return (
        join_lookup(comparison_years, materialize_for_join(category_totals), join_key)
        .groupBy(*FLAG_KEY, "yoy_real_change")
        .agg(expr("sum(sign * market_total) - yoy_real_change AS others_change"))
        .withColumn("offset_share", expr(f"least(greatest({offset_share_sql}, 0), 1)"))
    )


def _filter_outlier_changes(changes: Column, limits: Limits) -> Column:
    """Add ``z`` to each change and keep the large outliers. ``changes`` must be sorted by ratio."""
    ratios = changes["ratio"]

    def add_zscores(median: Column, mad: Column) -> Column:
        return transform(
            changes,
            lambda change: change.withField(
                "z", modified_zscore(change.ratio, median, mad)
            ),
        )

    def score_with_median(median: Column) -> Column:
        mad = sorted_median(sorted_abs_deviations(ratios, median))
        return let(mad, lambda value: add_zscores(median, value))

    scored = let(sorted_median(ratios), score_with_median)
    return F.filter(
        scored, lambda change: change.is_large & (F.abs(change.z) >= limits.min_z)
    )


def backtest_flags(ledger: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Summarize the ledger year-ends at which each series-year would have been flagged.

    A series' flags only change in years in which it has lines, so it is scored once for each of
    those, and the result is carried forward through the ledger's years until the next.
    """
    years = ledger.selectExpr("sort_array(collect_set(year(paid_on)))").first()[0]
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    as_of_flags = (
        filter_candidate_series(yearly_totals(ledger), limits)
        .select(
            *SERIES_KEY,
            col("year").alias("scored_in"),
            lead("year").over(year_window).alias("scored_next"),
            count("*").over(year_window).alias("year_count"),
            sort_array(collect_list(expr(_CHANGE_STRUCT_SQL)).over(year_window)).alias(
                "moves"
            ),
            lit(years).cast("array<int>").alias("years"),
        )
        .filter(f"year_count >= {limits.min_years}")
        .select(
            *SERIES_KEY,
            explode(_filter_outlier_changes(col("moves"), limits)["year"]).alias(
                "year"
            ),
            expr(
                "filter(years, y -> y >= scored_in AND nvl(y < scored_next, true)) AS as_of"
            ),
            expr("scored_next IS NULL AS is_latest"),
        )
    )
    return as_of_flags.groupBy(*FLAG_KEY).agg(
        expr("min(array_min(as_of)) AS first_as_of"),
        expr("max(array_max(as_of)) AS last_as_of"),
        expr("int(sum(size(as_of))) AS as_of_count"),
        expr("max(is_latest) AS still_flagged"),
    )


def find_masked_anomalies(yearly: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Find anomalies masked by larger ones, by iteratively removing flagged years and rescoring.

    Series are independent and have at most one ratio per year, so all iterations run on an array
    within a single row per series and trigger no additional Spark jobs.
    """

    def accumulate_outliers(acc: Column, pass_no: Column) -> Column:
        remaining = F.filter(
            "moves", lambda change: ~array_contains(acc["year"], change.year)
        )
        outliers = let(
            remaining, lambda changes: _filter_outlier_changes(changes, limits)
        )
        new_flags = transform(
            outliers,
            lambda change: struct(
                change.year, pass_no.alias("pass_no"), change.ratio, change.z
            ),
        )
        should_continue = (pass_no == 1) | (
            array_contains(acc["pass_no"], pass_no - 1)
            & (size("moves") - size(acc) >= _MIN_RATIOS_FOR_OUTLIER_REMOVAL)
        )
        return when(should_continue, concat(acc, new_flags)).otherwise(acc)

    empty_flags = array().cast(
        "array<struct<year: int, pass_no: int, ratio: double, z: double>>"
    )
    return (
        filter_candidate_series(yearly, limits)
        .groupBy(*SERIES_KEY)
        .agg(expr(f"sort_array(collect_list({_CHANGE_STRUCT_SQL})) AS moves"))
        .select(
            *SERIES_KEY,
            inline(
                aggregate(
                    expr("sequence(1, size(moves))"), empty_flags, accumulate_outliers
                )
            ),
        )
        .selectExpr(
            *FLAG_KEY,
            "pass_no AS round_no",
            "ratio AS yoy_real_pct",
            "z AS modified_zscore",
        )
    )
