"""Constants and SQL fragments shared across queries."""

from datetime import date

# Fixed reference date, so query results do not depend on the system clock.
TODAY = date(2026, 1, 28)

LINE_FIELDS = "paid_on, buyer, vendor, category, invoice_no, amount"

TYPED_LINES_SQL = r"""
SELECT *,
    CASE
        WHEN regexp_full_match(paid_text, ' *\d{2}\.\d{2}\.\d{4} *')
            THEN try_strptime(trim(paid_text), '%d.%m.%Y')
        WHEN regexp_full_match(paid_text, ' *\d{4}-\d{2}-\d{2}([ T]\d\d?:\d\d.*)? *')
            THEN try_strptime(left(trim(paid_text), 10), '%Y-%m-%d')
    END::DATE AS paid_on,
    CASE
        WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(amount_text AS DOUBLE))
            THEN try_cast(amount_text AS DOUBLE)
    END AS amount,
    date_trunc('month', booked_on)::DATE AS part_month
FROM provider_lines
"""

STORED_LINES_SQL = (
    "SELECT *, date_trunc('month', chunk_from)::DATE AS part_month FROM ledger_lines"
)


def amount_text_sql(amount: str) -> str:
    """Build SQL to format an amount in whole units with dot thousands separators, keeping nulls."""
    digits = (
        f"replace(format('{{:,}}', round_even(abs({amount}), 0)::BIGINT), ',', '.')"
    )
    return f"(if(signbit({amount}::DOUBLE), '-', '') || {digits})"


def repaired_name_sql(name: str) -> str:
    """Build SQL to correct a name with a single lookup in ``name_fixes``."""
    return (
        f"coalesce((SELECT good_name FROM name_fixes WHERE bad_name = {name}), {name})"
    )


def scored_years_sql(
    table: str = "ledger_lines", series: str = "buyer, vendor, category"
) -> str:
    """Build SQL for each series' yearly totals, year-over-year changes and anomaly statistics."""
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in series.split(", "))
    return f"""
    WITH yearly AS (
        SELECT year(paid_on)::INT AS year, {series}, sum(amount) AS actual_real
        FROM {table} WHERE paid_on IS NOT NULL AND {not_null_filter} GROUP BY ALL
    ), compared AS (
        SELECT *, lag(year) OVER earlier AS prior_year, lag(actual_real) OVER earlier AS prior_real,
            actual_real - prior_real AS yoy_real_change,
            if(abs(prior_real) >= 1e-6, yoy_real_change / abs(prior_real), NULL) AS yoy_real_pct
        FROM yearly WINDOW earlier AS (PARTITION BY {series} ORDER BY year)
    ), centred AS (
        SELECT *, count(*) OVER series AS year_count,
            median(yoy_real_pct) OVER series AS median_ratio
        FROM compared WINDOW series AS (PARTITION BY {series})
    )
    SELECT *, abs(yoy_real_change) AS abs_change_real,
        ['decrease', 'flat', 'increase'][coalesce(sign(yoy_real_change), 0) + 2] AS direction,
        abs(coalesce(yoy_real_pct, yoy_real_change)) AS anomaly_score,
        median(abs(yoy_real_pct - median_ratio)) OVER (PARTITION BY {series}) AS mad_ratio,
        0.6745 * (yoy_real_pct - median_ratio) / nullif(mad_ratio, 0) AS modified_zscore
    FROM centred
    """


IS_FLAGGED_SQL = """
    year_count >= 4 AND abs(yoy_real_pct) >= 0.25 AND abs(modified_zscore) >= 3.5
    AND abs(prior_real) >= 2000000 AND abs_change_real >= 5000000
"""


def flags_sql(
    table: str = "ledger_lines", series: str = "buyer, vendor, category"
) -> str:
    """Build SQL to select the years flagged as anomalous for each series in ``table``."""
    return f"""
    SELECT year, {series}, actual_real, prior_real, yoy_real_change, yoy_real_pct,
        abs_change_real, direction, anomaly_score
    FROM ({scored_years_sql(table, series)}) WHERE {IS_FLAGGED_SQL}
    """
