"""Queries for saved reports and buyer-vendor spend analysis."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import reports, spending
from spendlens.plans.shared import amount_text_sql, repaired_name_sql
from spendlens.sources.inputs import read_input_ledger, read_input
from spendlens.storage.scratch import materialize

_LINES_CTE = """
WITH lines AS (
    SELECT year(paid_on)::INT AS year, buyer, coalesce(category, '(empty)') AS category, amount
    FROM ledger_lines
)"""

_REPORTS_CTE = f"""{_LINES_CTE}, reports AS (
    SELECT view_id, coalesce(mode = 'by_category', false) AS by_category, year AS chosen_year,
        if(buyer IN (SELECT buyer FROM lines), buyer, NULL) AS chosen_buyer,
        if(category IN (SELECT category FROM lines), category, NULL) AS chosen_category
    FROM report_views
), listed AS (
    SELECT *, if(by_category, buyer, category) AS name FROM reports JOIN lines
        ON (by_category OR chosen_buyer IS NULL OR chosen_buyer = buyer)
        AND (NOT by_category OR chosen_category IS NULL OR chosen_category = category)
), series AS (
    SELECT view_id, year, name AS series_name, coalesce(sum(amount), 0) AS total_sum FROM listed
    WHERE year IS NOT NULL AND (chosen_buyer IS NULL OR chosen_buyer = buyer)
        AND (chosen_category IS NULL OR chosen_category = category)
    GROUP BY ALL
)"""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    totals = materialize(reports.report_totals(read_input_ledger(spark, data_dir)))
    return totals, reports.resolve_reports(
        totals, read_input(spark, data_dir, "report_views")
    )


def report_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each saved report's table: a buyer's spend by category, or a category's by buyer.

    Groups are sorted by net spend descending, with separate payment and credit totals. The grand
    total is at ``pos`` 0. Null categories appear as ``(empty)``. A buyer or category filter that
    matches no ledger line is ignored rather than producing an empty report.
    """
    return reports.build_report_tables(*_inputs(spark, data_dir))


REPORT_PAGE_SQL = f"""{_REPORTS_CTE}, sums AS (
    SELECT view_id, name AS group_label, sum(amount) AS total_sum,
        sum(greatest(amount, 0)) AS positive_sum, sum(least(amount, 0)) AS negative_sum,
        count(*) AS row_count
    FROM listed WHERE chosen_year IS NULL OR chosen_year = year GROUP BY ALL
)
SELECT view_id,
    row_number() OVER (PARTITION BY view_id ORDER BY total_sum DESC NULLS LAST, group_label) AS pos,
    * EXCLUDE (view_id)
FROM sums
UNION ALL
SELECT view_id, 0, NULL, coalesce(sum(total_sum), 0), coalesce(sum(positive_sum), 0),
    coalesce(sum(negative_sum), 0), coalesce(sum(row_count), 0)::BIGINT
FROM report_views LEFT JOIN sums USING (view_id) GROUP BY view_id
"""


def report_display_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``report_page`` for display, with corrected names and amounts in whole units.

    Names are corrected after aggregation, so spelling variants remain separate rows. The grand
    total is rounded after summing, so it may differ from the sum of the displayed groups.
    """
    fixes = read_input(spark, data_dir, "name_fixes")
    return reports.build_display_tables(*_inputs(spark, data_dir), fixes)


REPORT_DISPLAY_TABLE_SQL = f"""
SELECT view_id, pos, group_label, {repaired_name_sql("group_label")} AS display_label,
    coalesce({amount_text_sql("total_sum")}, '') AS total_text,
    {amount_text_sql("positive_sum")} AS positive_text,
    {amount_text_sql("negative_sum")} AS negative_text, row_count
FROM ({REPORT_PAGE_SQL})
"""


def report_option_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer and category filter options for reports, with totals across all years.

    Each ``section`` is sorted by name, and ``display_name`` is the corrected spelling. The single
    ``all_buyers`` row aggregates all lines with a non-null buyer.
    """
    fixes = read_input(spark, data_dir, "name_fixes")
    return reports.compute_option_totals(read_input_ledger(spark, data_dir), fixes)


REPORT_OPTION_TOTALS_SQL = f"""{_LINES_CTE}, sums AS (
    SELECT 'buyer' AS section, buyer AS name, sum(amount) AS total_sum, count(*) AS row_count
    FROM lines WHERE buyer IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'category', category, sum(amount), count(*) FROM lines GROUP BY ALL
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY name) AS pos, name,
    {repaired_name_sql("name")} AS display_name, total_sum, row_count
FROM sums
UNION ALL
SELECT 'all_buyers', 1, NULL, NULL, coalesce(sum(amount), 0), count(*)
FROM lines WHERE buyer IS NOT NULL
"""


def report_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved report's yearly spend by category or by buyer, depending on its mode.

    Unlike the report table, this applies both the buyer and category filters and covers all years.
    """
    return reports.compute_yearly_series(*_inputs(spark, data_dir))


REPORT_YEARLY_SERIES_SQL = f"""{_REPORTS_CTE}
SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY year, series_name) AS pos,
    year, series_name, total_sum
FROM series
"""


def report_top_series_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's top 12 series from ``report_yearly_series``, zero-filled for charting.

    Each series has a row for every year in which the report has data, with missing values set to 0.
    """
    return reports.build_top_series_grid(*_inputs(spark, data_dir))


REPORT_TOP_SERIES_GRID_SQL = f"""{_REPORTS_CTE}, largest AS (
    SELECT view_id, series_name, sum(total_sum) AS series_total,
        row_number() OVER (
            PARTITION BY view_id ORDER BY sum(total_sum) DESC, min(year), series_name
        )::INT AS series_rank
    FROM series WHERE series_name IS NOT NULL
    GROUP BY view_id, series_name QUALIFY series_rank <= 12
)
SELECT view_id, series_rank, series_name, series_total, year, coalesce(total_sum, 0) AS total_sum
FROM largest JOIN (SELECT DISTINCT view_id, year FROM series) USING (view_id)
LEFT JOIN series USING (view_id, series_name, year)
"""


def report_chart_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize chart data to JSON, with one row per saved report.

    The payload contains the axis years, the year filter options for the report table, and the
    series from ``report_top_series_grid`` as objects with ``label`` and ``data`` fields.
    """
    return reports.build_chart_json(*_inputs(spark, data_dir))


def buyer_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each buyer's spend since its previous observed year.

    The components are new vendors, lost vendors, and growth and decline among vendors present in
    both years. The four components sum to the difference between the yearly totals.
    """
    return spending.compute_change_bridge(read_input_ledger(spark, data_dir))


BUYER_CHANGE_BRIDGE_SQL = """
WITH sums AS (
    SELECT buyer, year(paid_on)::INT AS paid_in, vendor, coalesce(sum(amount), 0) AS spend
    FROM ledger_lines WHERE buyer IS NOT NULL AND paid_on IS NOT NULL GROUP BY ALL
), years AS (
    SELECT buyer, paid_in AS year, lag(paid_in) OVER (PARTITION BY buyer ORDER BY paid_in)
        AS prior_year
    FROM sums GROUP BY buyer, paid_in QUALIFY prior_year IS NOT NULL
), vendors AS (
    SELECT buyer, year, prior_year, vendor, sum(spend) FILTER (paid_in = year) AS later,
        sum(spend) FILTER (paid_in = prior_year) AS earlier
    FROM years JOIN sums USING (buyer) WHERE paid_in IN (year, prior_year) GROUP BY ALL
)
SELECT buyer, year, prior_year, sum(later) AS total, sum(earlier) AS prior_total,
    sum(if(earlier IS NULL, later, 0)) AS new_change,
    sum(if(later IS NULL, -earlier, 0)) AS lost_change,
    sum(greatest(later - earlier, 0)) AS growth, sum(least(later - earlier, 0)) AS decline
FROM vendors GROUP BY ALL
"""


def buyer_vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor concentration metrics for each buyer and year.

    Among vendors with positive net spend, returns the top vendor's share, the Herfindahl-Hirschman
    index (sum of squared shares) and the minimum number of vendors that account for 80% of spend.
    """
    return spending.compute_vendor_concentration(read_input_ledger(spark, data_dir))


BUYER_VENDOR_CONCENTRATION_SQL = """
WITH sums AS (
    SELECT buyer, year(paid_on)::INT AS year, vendor, sum(amount) AS paid FROM ledger_lines
    WHERE buyer IS NOT NULL AND vendor IS NOT NULL AND paid_on IS NOT NULL
    GROUP BY ALL HAVING paid > 0
), running AS (
    SELECT *, sum(paid) OVER (PARTITION BY buyer, year) AS total,
        sum(paid) OVER (PARTITION BY buyer, year ORDER BY paid DESC, vendor) AS so_far
    FROM sums
)
SELECT buyer, year, count(*) AS vendor_count, sum(paid) AS spend,
    first(vendor ORDER BY paid DESC, vendor) AS top_vendor, max(paid / total) AS top_share,
    sum((paid / total) ** 2) AS hhi, count(*) FILTER (so_far * 5 < total * 4) + 1 AS vendors_for_80
FROM running GROUP BY ALL
"""
