"""Queries for the ledger explorer."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.ingest import combine_files
from spendlens.operators import explorer
from spendlens.plans.shared import LINE_FIELDS, amount_text_sql, repaired_name_sql
from spendlens.sources.inputs import read_input_ledger, read_input
from spendlens.storage.ledger import MonthlyLedger, read_ledger
from spendlens.storage.scratch import scratch_path

_NEWEST_FIRST = "paid_on DESC NULLS LAST, buyer, vendor, category, invoice_no, amount"
_TOTALS_SQL = """
    coalesce(sum(amount), 0) AS sum_total,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS sum_pos,
    coalesce(sum(-amount) FILTER (amount < 0), 0) AS sum_neg
"""


def explorer_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of ledger lines, newest first, for each saved explorer view.

    A view filters on year, buyer, vendor and category. Each row also includes the view's row count,
    page count, and net, payment and credit totals. An empty page returns a placeholder row with
    ``pos`` 0 to preserve the totals.
    """
    views = read_input(spark, data_dir, "explorer_views")
    return explorer.get_explorer_pages(
        explorer.select_ledger_fields(read_input_ledger(spark, data_dir)), views
    )


EXPLORER_PAGE_SQL = f"""
WITH scopes AS (
    SELECT view_id, l.* FROM explorer_views v JOIN ledger_lines l
        ON (v.year IS NULL OR v.year = year(paid_on)) AND (v.buyer IS NULL OR v.buyer = l.buyer)
        AND (v.vendor IS NULL OR v.vendor = l.vendor)
        AND (v.category IS NULL OR v.category = l.category)
), totals AS (
    SELECT view_id, greatest(coalesce(page_size, 50), 1)::BIGINT AS size,
        (greatest(coalesce(page, 1), 1) - 1) * size AS skipped,
        count(scopes.view_id) AS row_count, {_TOTALS_SQL}
    FROM explorer_views LEFT JOIN scopes USING (view_id) GROUP BY view_id, page, page_size
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY {_NEWEST_FIRST}) AS n FROM scopes
)
SELECT t.view_id, coalesce(n - skipped, 0)::INT AS pos, {LINE_FIELDS}, row_count,
    ceil(row_count / size)::BIGINT AS page_count, sum_total, sum_pos, sum_neg
FROM totals t LEFT JOIN numbered l ON t.view_id = l.view_id AND n - skipped BETWEEN 1 AND size
"""


def exports_to_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable raw files into a ledger and return the page for each saved view.

    Pages match ``explorer_page``, with corrected names and amounts in whole units. Export columns
    outside the ledger schema are preserved and combined into ``extra_text``.
    """
    ledger = MonthlyLedger(spark, scratch_path(spark, "ledger"))
    combine_files(read_input(spark, data_dir, "raw_files"), ledger)
    return explorer.get_formatted_pages(
        read_ledger(spark, ledger.path),
        read_input(spark, data_dir, "explorer_views"),
        read_input(spark, data_dir, "name_fixes"),
    )


def explorer_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer, vendor and category facet counts for each saved explorer view.

    Each facet is counted with all filters applied except its own, so ``row_count`` is the number of
    rows that selecting the value would return. ``label`` uses the corrected name, but spelling
    variants are not merged because filters use exact matching.
    """
    return explorer.compute_facet_counts(
        read_input_ledger(spark, data_dir),
        read_input(spark, data_dir, "explorer_views"),
        read_input(spark, data_dir, "name_fixes"),
    )


EXPLORER_FACETS_SQL = f"""
WITH lines AS (
    SELECT *, unnest(['buyer', 'vendor', 'category']) AS facet,
        unnest([buyer, vendor, category]) AS facet_value
    FROM ledger_lines
), counts AS (
    SELECT view_id, facet, facet_value, count(*) AS row_count
    FROM explorer_views v JOIN lines l ON (v.year IS NULL OR v.year = year(paid_on))
        AND (facet = 'buyer' OR v.buyer IS NULL OR v.buyer = l.buyer)
        AND (facet = 'vendor' OR v.vendor IS NULL OR v.vendor = l.vendor)
        AND (facet = 'category' OR v.category IS NULL OR v.category = l.category)
    WHERE facet_value IS NOT NULL GROUP BY ALL
)
SELECT view_id, facet, facet_value,
    row_number() OVER (PARTITION BY view_id, facet ORDER BY facet_value) AS pos, row_count,
    {repaired_name_sql("facet_value")} || ' (' || {amount_text_sql("row_count")} || ')' AS label
FROM counts
"""


def explorer_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a lookup table of explorer totals for each filter combination that has data.

    ``filter_mask`` is a bitmask of the active filters: 8 for year, 4 for buyer, 2 for vendor and 1
    for category. The row with mask 0 is the grand total.
    """
    return explorer.build_totals_cube(read_input_ledger(spark, data_dir))


EXPLORER_TOTALS_CUBE_SQL = f"""
SELECT (15 - grouping(year, buyer, vendor, category))::INT AS filter_mask,
    year, buyer, vendor, category, count(*) AS row_count, {_TOTALS_SQL}
FROM (SELECT *, year(paid_on)::INT AS year FROM ledger_lines)
GROUP BY CUBE (year, buyer, vendor, category)
HAVING (grouping(year) = 1 OR year IS NOT NULL) AND (grouping(buyer) = 1 OR buyer IS NOT NULL)
    AND (grouping(vendor) = 1 OR vendor IS NOT NULL)
    AND (grouping(category) = 1 OR category IS NOT NULL)
"""


def ledger_display_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full ledger for display, newest first, with 50 lines per page.

    Known misspellings are corrected after sorting. Amounts are formatted in whole units with a dot
    as the thousands separator.
    """
    fixes = read_input(spark, data_dir, "name_fixes")
    return explorer.paginate_ledger(read_input_ledger(spark, data_dir), fixes)


LEDGER_DISPLAY_PAGES_SQL = f"""
SELECT n // 50 + 1 AS page, (n % 50 + 1)::INT AS pos, paid_on,
    {repaired_name_sql("buyer")} AS buyer, {repaired_name_sql("vendor")} AS vendor,
    {repaired_name_sql("category")} AS category, invoice_no,
    coalesce({amount_text_sql("amount")}, '') AS amount_text
FROM (SELECT *, row_number() OVER (ORDER BY {_NEWEST_FIRST}) - 1 AS n FROM ledger_lines)
"""
