"""Queries for saved drill-down views."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.csv_exports import export_drilldowns
from spendlens.operators import drilldown
from spendlens.plans.shared import amount_text_sql
from spendlens.sources.inputs import read_input_ledger, read_input
from spendlens.storage.scratch import scratch_path

_PAIRS_CTE = """
WITH parents AS (
    SELECT *, unnest(['buyer', 'vendor', 'category']) AS parent_dim,
        unnest([buyer, vendor, category]) AS parent_value
    FROM ledger_lines
), pairs AS (
    SELECT *, unnest(['buyer', 'vendor', 'category', 'invoice_no']) AS child_dim,
        unnest([buyer, vendor, category, invoice_no]) AS child
    FROM parents
)"""

_SCOPES_CTE = f"""{_PAIRS_CTE}, dims AS (
    SELECT *, if(parent_dim IN ('vendor', 'category'), parent_dim, 'buyer') AS parent,
        list_filter(['buyer', 'vendor', 'category', 'invoice_no'], lambda d: d <> parent) AS allowed
    FROM drilldown_views
), choices AS (
    SELECT view_id, parent AS parent_dim,
        (
            SELECT coalesce(min(p.parent_value) FILTER (p.parent_value = d.parent_value),
                min(p.parent_value))
            FROM parents p WHERE p.parent_dim = d.parent
        ) AS parent_value,
        if(list_contains(allowed, child_dim), child_dim, allowed[1]) AS child_dim,
        child_value, year, page, page_size
    FROM dims d
), scopes AS (
    SELECT *, if(bool_or(year(paid_on) = year) OVER (PARTITION BY view_id), year, NULL) AS used_year
    FROM choices JOIN pairs USING (parent_dim, parent_value, child_dim)
    WHERE child_value IS NULL OR child_value = child
), selected AS (
    FROM scopes WHERE used_year IS NULL OR used_year = year(paid_on)
)"""

_ORDER_BY_ABS_AMOUNT = "ORDER BY abs(sum(amount)) DESC NULLS LAST, child"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input_ledger(spark, data_dir), read_input(
        spark, data_dir, "drilldown_views"
    )


def drilldown_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved drill-down's resolved filters and matching line count.

    Saved filters can become stale. An unknown dimension falls back to the first allowed one, an
    unmatched parent value to the first in sort order, and a year with no lines to all years.
    """
    return drilldown.summarize_selections(*_inputs(spark, data_dir))


DRILLDOWN_SELECTION_SQL = f"""{_SCOPES_CTE}
SELECT view_id, c.parent_dim, c.parent_value, c.child_dim, c.child_value,
    max(used_year) AS year, count(s.view_id) AS row_count
FROM choices c LEFT JOIN selected s USING (view_id) GROUP BY ALL
"""


def drilldown_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 child values for each saved drill-down.

    Child values are ranked by absolute net spend, so a large credit ranks as high as a large
    payment. Filters are first resolved as in ``drilldown_selection``.
    """
    return drilldown.get_top_children(*_inputs(spark, data_dir))


DRILLDOWN_PAGE_SQL = f"""{_SCOPES_CTE}
SELECT view_id, row_number() OVER (PARTITION BY view_id {_ORDER_BY_ABS_AMOUNT})::INT AS pos,
    parent_dim, parent_value, child_dim, child AS child_value,
    coalesce(sum(amount), 0) AS amount_sum, count(*) AS row_count
FROM selected WHERE child IS NOT NULL
GROUP BY view_id, parent_dim, parent_value, child_dim, child QUALIFY pos <= 500
"""


def drilldown_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved drill-down's net spend for every year with matching lines.

    The view's year filter is ignored, since the result supplies the options for that filter.
    """
    return drilldown.compute_yearly_spend(*_inputs(spark, data_dir))


DRILLDOWN_YEARLY_SQL = f"""{_SCOPES_CTE}
SELECT view_id, year(paid_on)::INT AS year, coalesce(sum(amount), 0) AS amount_sum
FROM scopes WHERE paid_on IS NOT NULL GROUP BY ALL
"""


def drilldown_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of matching lines per saved drill-down, newest first.

    The page size is clamped between 25 and 500, and a page number past the end returns the last
    page.
    """
    return drilldown.get_record_pages(*_inputs(spark, data_dir))


DRILLDOWN_RECORDS_SQL = f"""{_SCOPES_CTE}, numbered AS (
    SELECT *, least(greatest(coalesce(page_size, 100), 25), 500) AS size,
        ceil(count(*) OVER (PARTITION BY view_id) / size)::BIGINT AS page_count,
        row_number() OVER (
            PARTITION BY view_id ORDER BY paid_on DESC NULLS LAST, child, invoice_no, amount
        ) - 1 AS n
    FROM selected
)
SELECT view_id, (n % size + 1)::INT AS pos, n // size + 1 AS page, page_count, paid_on,
    parent_value, child AS child_value, invoice_no, amount
FROM numbered WHERE n // size + 1 = least(greatest(coalesce(numbered.page, 1), 1), page_count)
"""


def drilldown_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all lines of every saved drill-down as CSV and return the rows read back.

    The files use the provider's headers and formatted amounts, with the newest lines first. The
    year filter has no fallback, so a year with no lines produces a header-only file.
    """
    return export_drilldowns(
        *_inputs(spark, data_dir), scratch_path(spark, "drilldowns")
    )


DRILLDOWN_EXPORT_CSV_SQL = f"""{_SCOPES_CTE}
SELECT view_id, paid_on::VARCHAR AS paid_text, nullif(buyer, '') AS buyer,
    nullif(vendor, '') AS vendor, nullif(category, '') AS category,
    nullif(invoice_no, '') AS invoice_no, {amount_text_sql("amount")} AS amount_text
FROM scopes WHERE year IS NULL OR year = year(paid_on)
"""


def drilldown_all_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a lookup table of the top 500 child values for every buyer, vendor and category.

    Each parent is broken down by the other two dimensions and by invoice, across all years, and
    ranked as in ``drilldown_page``.
    """
    return drilldown.get_all_top_children(read_input_ledger(spark, data_dir))


DRILLDOWN_ALL_PARENTS_SQL = f"""{_PAIRS_CTE}
SELECT parent_dim, child_dim, parent_value,
    row_number() OVER (PARTITION BY parent_dim, child_dim, parent_value {_ORDER_BY_ABS_AMOUNT})::INT
        AS pos,
    child AS child_value, coalesce(sum(amount), 0) AS amount_sum, count(*) AS row_count
FROM pairs WHERE parent_dim <> child_dim AND parent_value IS NOT NULL AND child IS NOT NULL
GROUP BY parent_dim, child_dim, parent_value, child QUALIFY pos <= 500
"""
