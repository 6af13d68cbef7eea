"""Ledger data quality checks: missing, duplicate and late data, and provider reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, inline, lit, trunc

from spendlens.functions.amounts import sum_or_zero
from spendlens.functions.dates import utc_date, expand_to_full_months
from spendlens.operators.availability import parse_provider_lines
from spendlens.operators.names import CORRUPTION_MARKERS
from spendlens.schema import CHUNK_FIELDS, FIELDS, NAME_FIELDS
from spendlens.storage.ledger import validate_chunk_schema
from spendlens.storage.scratch import materialize

# Maps each check name to a SQL predicate that is true for failing lines.
LINE_CHECKS = {
    "no_date": "paid_on IS NULL",
    "no_buyer": "buyer IS NULL",
    "no_vendor": "vendor IS NULL",
    "no_category": "category IS NULL",
    "no_invoice": "invoice_no IS NULL",
    "no_amount": "amount IS NULL",
    "outside_window": "paid_on NOT BETWEEN chunk_from AND chunk_to",
    "damaged_name": " OR ".join(
        f"contains({field}, '{marker}')"
        for field in NAME_FIELDS
        for marker in CORRUPTION_MARKERS
    ),
    "unscorable": " OR ".join(
        f"{field} IS NULL" for field in ["paid_on", *NAME_FIELDS]
    ),
}


def validate_chunks(ledger: DataFrame) -> DataFrame:
    """Return the count and total absolute amount of failing lines per chunk and check."""
    validate_chunk_schema(ledger)
    result_structs = (f"""named_struct(
            'check_name', '{name}',
            'line_count', count(*),
            'failed_lines', count_if({name}),
            'failed_amount', nvl(sum(if({name}, abs(amount), 0)), 0)
        )""" for name in LINE_CHECKS)
    return (
        ledger.selectExpr(
            "*", *(f"{predicate} AS {name}" for name, predicate in LINE_CHECKS.items())
        )
        .groupBy(*CHUNK_FIELDS)
        .agg(expr(f"array({', '.join(result_structs)}) AS results"))
        .select(*CHUNK_FIELDS, inline("results"))
    )


def mark_superseded_lines(ledger: DataFrame) -> DataFrame:
    """Add a ``superseded`` flag for lines whose payment date was redelivered by a later chunk.

    Identical lines can be legitimate, so lines are not compared. Instead, each date is assigned to
    the latest chunk covering it. That lookup has one row per calendar day, so it is broadcast.
    """
    validate_chunk_schema(ledger)
    latest_chunk_by_day = (
        ledger.select(*CHUNK_FIELDS)
        .filter("chunk_from <= chunk_to")
        .distinct()
        .selectExpr(
            "*", "explode(sequence(0, datediff(chunk_to, chunk_from))) AS days_in"
        )
        .groupBy(expr("date_add(chunk_from, days_in) AS paid_on"))
        .agg(expr("max(struct(chunk_from, chunk_to)) AS owner"))
    )
    is_superseded = "paid_on BETWEEN chunk_from AND chunk_to AND owner != struct(chunk_from, chunk_to)"
    return ledger.join(
        broadcast(materialize(latest_chunk_by_day)), "paid_on", "left"
    ).select(*ledger.columns, expr(f"nvl({is_superseded}, false) AS superseded"))


def reconcile(ledger: DataFrame, provider_lines: DataFrame) -> DataFrame:
    """Return lines whose ledger and provider counts differ, within months present in both.

    Lines have no primary key, so the sources are compared as multisets in a single aggregation,
    without a join. The list of shared months is small and is pushed down to both scans.
    """
    sources = {"chunk_from": ledger, "booked_on": parse_provider_lines(provider_lines)}
    ledger_months, provider_months = (
        rows.select(trunc(date_col, "month")) for date_col, rows in sources.items()
    )
    months = sorted(
        row[0]
        for row in ledger_months.distinct()
        .intersect(provider_months.distinct())
        .collect()
    )

    def filter_to_shared_months(date_col: str) -> DataFrame:
        in_range = (
            col(date_col).between(*expand_to_full_months(months[0], months[-1]))
            if months
            else "false"
        )
        lines = (
            sources[date_col]
            .filter(in_range)
            .withColumn("part_month", trunc(date_col, "month"))
        )
        return lines.filter(col("part_month").isin(months)).select(
            "part_month", *FIELDS
        )

    return (
        filter_to_shared_months("chunk_from")
        .withColumn("is_stored", lit(True))
        .union(filter_to_shared_months("booked_on").withColumn("is_stored", lit(False)))
        .groupBy("part_month", *FIELDS)
        .agg(
            expr("count_if(is_stored) AS stored_count"),
            expr("count_if(NOT is_stored) AS provider_count"),
        )
        .filter("stored_count != provider_count")
        .withColumn(
            "status", expr("if(provider_count > stored_count, 'missing', 'surplus')")
        )
    )


def late_lines(provider_lines: DataFrame) -> DataFrame:
    """Summarize late-arriving lines per publication date.

    The watermark (``mark``) is the latest booking date published on any earlier day. Lines booked
    before it are late, and an incremental refresh from the watermark misses them. Lines are
    pre-aggregated by publication and booking date, and the window sees one row per publication date.
    """
    daily_totals = materialize(
        parse_provider_lines(provider_lines)
        .groupBy(utc_date("published_at").alias("published_on"), "booked_on")
        .agg(expr("count(*) AS lines"), expr("sum(amount) AS amount"))
    )
    watermarks = (
        daily_totals.groupBy("published_on")
        .agg(expr("max(booked_on) AS latest"))
        .selectExpr(
            "published_on",
            "max(latest) OVER (ORDER BY published_on "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark",
        )
    )
    return (
        daily_totals.join(watermarks, "published_on")
        .groupBy("published_on", "mark")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(if(booked_on < mark, lines, 0)) AS late_lines"),
            expr(
                "sum(if(booked_on < trunc(mark, 'month'), lines, 0)) AS earlier_month_lines"
            ),
            sum_or_zero(expr("if(booked_on < mark, amount, 0)")).alias("late_amount"),
            expr("max(greatest(datediff(mark, booked_on), 0)) AS max_days_late"),
        )
    )


def find_month_gaps(ledger: DataFrame) -> DataFrame:
    """Find gaps of one or more months between the months in which a buyer has lines."""
    buyer_window = "OVER (PARTITION BY buyer ORDER BY month)"
    return (
        ledger.filter("buyer IS NOT NULL AND paid_on IS NOT NULL")
        .groupBy("buyer", trunc("paid_on", "month").alias("month"))
        .agg(expr("count(*) AS lines_before"))
        .selectExpr(
            "*",
            f"lead(month) {buyer_window} AS next_month",
            f"lead(lines_before) {buyer_window} AS lines_after",
        )
        .selectExpr(
            "buyer",
            "add_months(month, 1) AS gap_from",
            "add_months(next_month, -1) AS gap_to",
            "int(months_between(next_month, month)) - 1 AS month_count",
            "lines_before",
            "lines_after",
        )
        .filter("month_count > 0")
    )


def find_duplicate_payments(ledger: DataFrame) -> DataFrame:
    """Find invoices with the same total paid on several days, and the ``excess`` net of refunds.

    A payment is the sum of an invoice's lines on one day. Payments and refunds are grouped by
    absolute amount, which avoids matching them pairwise.
    """
    invoice_keys = ["buyer", "vendor", "invoice_no"]
    return (
        ledger.filter(
            "buyer IS NOT NULL AND vendor IS NOT NULL AND paid_on IS NOT NULL"
        )
        .filter("invoice_no != '' AND amount IS NOT NULL")
        .groupBy(*invoice_keys, "paid_on")
        .agg(expr("sum(amount) AS paid"))
        .withColumn("paid", expr("if(paid = rint(paid), paid, round(paid, 2))"))
        .groupBy(*invoice_keys, F.abs("paid").alias("total"))
        .agg(
            expr("min(paid_on) FILTER (WHERE paid > 0) AS first_paid_on"),
            expr("max(paid_on) FILTER (WHERE paid > 0) AS last_paid_on"),
            expr("int(count_if(paid > 0)) AS payment_count"),
            expr("int(count_if(paid < 0)) AS refund_count"),
        )
        .filter("payment_count > 1")
        .selectExpr(
            *invoice_keys,
            "first_paid_on",
            "last_paid_on",
            "total",
            "payment_count",
            "refund_count",
            "total * greatest(payment_count - 1 - refund_count, 0) AS excess",
        )
    )
