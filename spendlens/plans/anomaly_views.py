"""Queries for saved anomaly views and flag details."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.csv_exports import export_anomalies
from spendlens.operators import anomaly_views
from spendlens.operators.anomalies import (
    FLAG_KEY,
    find_anomalies,
    flag_anomalous_years,
    yearly_totals,
)
from spendlens.plans.shared import (
    IS_FLAGGED_SQL,
    amount_text_sql,
    flags_sql,
    scored_years_sql,
)
from spendlens.sources.inputs import read_input_ledger, read_input
from spendlens.storage.scratch import materialize, scratch_path

_DISPLAY_COLUMNS_SQL = ", ".join(anomaly_views.DISPLAY_COLUMNS)

_VIEW_FLAGS_CTE = f"""
WITH named AS (
    SELECT f.*, view_id, page, page_size, v.year AS chosen_year, v.direction AS chosen_direction
    FROM anomaly_views v JOIN ({flags_sql()}) f ON dim_value IS NULL
        OR dim_value = CASE dim WHEN 'buyer' THEN buyer WHEN 'vendor' THEN vendor ELSE category END
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY view_id) AS flag_count,
        row_number() OVER (
            PARTITION BY view_id
            ORDER BY anomaly_score DESC, abs_change_real DESC, year, buyer, vendor, category
        ) AS n
    FROM named
    WHERE year = coalesce(chosen_year, year) AND direction = coalesce(chosen_direction, direction)
), paged AS (
    SELECT *, least(greatest(coalesce(page_size, 100), 25), 500) AS size,
        ceil(flag_count / size)::BIGINT AS page_count, (n - 1) // size + 1 AS own_page,
        ((n - 1) % size + 1)::INT AS pos
    FROM ranked WHERE own_page = least(greatest(coalesce(page, 1), 1), page_count)
)"""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    flags = materialize(find_anomalies(read_input_ledger(spark, data_dir)))
    return flags, read_input(spark, data_dir, "anomaly_views")


def anomaly_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of flags per saved anomaly view, ranked by descending score.

    A view filters on year, direction and one dimension. The page size is clamped between 25 and
    500, and a page number past the end returns the last page. Each row includes the view's flag and
    page counts, and the formatted score and percentage.
    """
    return anomaly_views.get_ranked_pages(*_inputs(spark, data_dir))


ANOMALY_PAGE_SQL = f"""{_VIEW_FLAGS_CTE}
SELECT view_id, pos, {_DISPLAY_COLUMNS_SQL}, printf('%.2f', anomaly_score) AS score_text,
    printf('%.1f%%', yoy_real_pct * 100) AS pct_text, flag_count, own_page AS page, page_count
FROM paged
"""


def anomaly_row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and formatted amounts for each row of ``anomaly_page``."""
    labelled = anomaly_views.with_row_labels(anomaly_page(spark, data_dir))
    return labelled.select(
        "view_id", "pos", "row_id", "change_text", "actual_text", "prior_text"
    )


ANOMALY_ROW_LABELS_SQL = f"""{_VIEW_FLAGS_CTE}
SELECT view_id, pos, concat_ws(':', pos - 1, year, buyer, vendor, category) AS row_id,
    {amount_text_sql("yoy_real_change")} AS change_text,
    {amount_text_sql("actual_real")} AS actual_text, {amount_text_sql("prior_real")} AS prior_text
FROM paged
"""


def anomaly_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every saved anomaly view as CSV and return the rows read back.

    An export contains all of the view's flags in rank order, ignoring pagination. Numbers keep
    their full precision, since the files are meant for further analysis.
    """
    return export_anomalies(
        *_inputs(spark, data_dir), scratch_path(spark, "anomaly-views")
    )


ANOMALY_EXPORT_CSV_SQL = (
    f"{_VIEW_FLAGS_CTE} SELECT view_id, n AS pos, {_DISPLAY_COLUMNS_SQL} FROM ranked"
)


def anomaly_resort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flags for each saved anomaly view, sorted by its ``sort_by`` column.

    Names use a case- and accent-insensitive collation. The default ranking breaks ties and also
    applies when a view does not specify a sortable column.
    """
    return anomaly_views.sort_flags(*_inputs(spark, data_dir))


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved anomaly view's yearly flag count and absolute change by direction.

    Only the view's dimension filter applies, so that the selected year and direction can be
    compared with the others.
    """
    return anomaly_views.compute_yearly_trend(*_inputs(spark, data_dir))


ANOMALY_TREND_SQL = f"""{_VIEW_FLAGS_CTE}
SELECT view_id, year, count(*) AS flag_count, sum(abs_change_real) AS abs_change_sum,
    sum(if(direction = 'increase', abs_change_real, 0)) AS increase_sum,
    sum(if(direction = 'decrease', abs_change_real, 0)) AS decrease_sum
FROM named GROUP BY ALL
"""


def anomaly_trend_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``anomaly_trend`` as chart data: one row per view, with year-aligned JSON arrays."""
    return anomaly_views.build_trend_json(*_inputs(spark, data_dir))


def anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flag's full series history, to distinguish a one-off spike from a level shift.

    ``with_history`` adds the yearly totals to each flag as a sorted array. This query explodes the
    array into one row per ``history_year``; ``year`` remains the flagged year.
    """
    yearly = materialize(yearly_totals(read_input_ledger(spark, data_dir)))
    flags = materialize(flag_anomalous_years(yearly).select(*FLAG_KEY))
    exploded_history = anomaly_views.with_history(flags, yearly).selectExpr(
        *FLAG_KEY, "posexplode(history) AS (place, entry)"
    )
    return exploded_history.selectExpr(
        *FLAG_KEY,
        "entry.year AS history_year",
        "place + 1 AS history_pos",
        "entry.amount",
        "entry.amount_text",
    )


ANOMALY_HISTORY_SQL = f"""
SELECT f.year, buyer, vendor, category, h.year AS history_year,
    row_number() OVER (PARTITION BY f.year, buyer, vendor, category ORDER BY h.year)::INT
        AS history_pos,
    coalesce(h.actual_real, 0) AS amount,
    coalesce({amount_text_sql("h.actual_real")}, '') AS amount_text
FROM ({flags_sql()}) f JOIN ({scored_years_sql()}) h USING (buyer, vendor, category)
"""


def anomaly_page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series history for each flag in ``anomaly_page``, with one row per year."""
    yearly = materialize(yearly_totals(read_input_ledger(spark, data_dir)))
    flags = materialize(flag_anomalous_years(yearly))
    pages = anomaly_views.get_ranked_pages(
        flags, read_input(spark, data_dir, "anomaly_views")
    )
    return anomaly_views.with_history(materialize(pages), yearly).selectExpr(
        "view_id", "pos", "inline(history) AS (history_year, amount, amount_text)"
    )


ANOMALY_PAGE_HISTORY_SQL = f"""{_VIEW_FLAGS_CTE}
SELECT view_id, pos, h.year AS history_year, coalesce(h.actual_real, 0) AS amount,
    coalesce({amount_text_sql("h.actual_real")}, '') AS amount_text
FROM paged JOIN ({scored_years_sql()}) h USING (buyer, vendor, category)
"""


def anomaly_invoice_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flag's top five invoices by absolute amount, to prioritize for review.

    Invoices come from whichever of the flag's two years has the larger absolute total, so a drop is
    explained by the prior year's payments. Credits can make an invoice's ``share`` of that year
    negative or greater than 1.
    """
    return anomaly_views.get_top_invoices(read_input_ledger(spark, data_dir))


ANOMALY_INVOICE_DRIVERS_SQL = f"""
WITH flags AS (
    SELECT *, if(abs(prior_real) > abs(actual_real), prior_year, year) AS driver_year
    FROM ({scored_years_sql()}) WHERE {IS_FLAGGED_SQL}
), invoices AS (
    SELECT year, buyer, vendor, category, driver_year, invoice_no, count(*) AS line_count,
        coalesce(sum(amount), 0) AS amount_sum
    FROM flags JOIN ledger_lines USING (buyer, vendor, category)
    WHERE year(paid_on) = driver_year GROUP BY ALL
)
SELECT year, buyer, vendor, category,
    row_number() OVER (flag ORDER BY abs(amount_sum) DESC, invoice_no)::INT AS pos,
    driver_year, invoice_no, line_count, amount_sum, amount_sum / sum(amount_sum) OVER flag AS share
FROM invoices WINDOW flag AS (PARTITION BY year, buyer, vendor, category) QUALIFY pos <= 5
"""
