"""Data quality queries that validate and repair the ledger."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.refresh import repair_overlaps
from spendlens.operators import quality
from spendlens.plans.shared import LINE_FIELDS, STORED_LINES_SQL, TYPED_LINES_SQL
from spendlens.sources.inputs import read_input_ledger, input_path, read_input
from spendlens.storage.ledger import read_ledger
from spendlens.storage.scratch import scratch_path
from spendlens.storage.table import Table


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total absolute amount of failing lines per chunk and check.

    The checks detect missing fields, dates outside the chunk's window and corrupted names.
    ``unscorable`` lines lack a date or a name and are excluded from anomaly detection. Checks with
    no failures still produce a row. A missing column or type mismatch raises ``ValueError``,
    whereas other queries would fill or cast the column.
    """
    raw_ledger = read_ledger(spark, input_path(data_dir, "ledger_lines"), conform=False)
    return quality.validate_chunks(raw_ledger)


LEDGER_VALIDATION_SQL = r"""
WITH checked AS (
    SELECT chunk_from, chunk_to, amount, paid_on IS NULL AS no_date, buyer IS NULL AS no_buyer,
        vendor IS NULL AS no_vendor, category IS NULL AS no_category,
        invoice_no IS NULL AS no_invoice, amount IS NULL AS no_amount,
        (paid_on < chunk_from OR paid_on > chunk_to) IS TRUE AS outside_window,
        regexp_matches(concat(buyer, vendor, category), '[?\x{FFFD}]') AS damaged_name,
        no_date OR no_buyer OR no_vendor OR no_category AS unscorable
    FROM ledger_lines
)
SELECT chunk_from, chunk_to, check_name, count(*) AS line_count,
    count(*) FILTER (failed) AS failed_lines,
    coalesce(sum(abs(amount)) FILTER (failed), 0) AS failed_amount
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (chunk_from, chunk_to, amount))
    INTO NAME check_name VALUE failed
)
GROUP BY ALL
"""


def chunk_overlap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dates covered by overlapping exports, then write and return the ledger.

    For each overlapping date, lines from the later export are kept and the rest are written to a
    separate table. Identical lines within one export are valid and are preserved, as are undated
    lines and those dated outside their export's window.
    """
    output_dir = scratch_path(spark, "overlaps")
    repaired_table = Table(spark, f"{output_dir}/repaired")
    repair_overlaps(
        read_input_ledger(spark, data_dir),
        repaired_table,
        Table(spark, f"{output_dir}/dropped"),
    )
    return repaired_table.read()


CHUNK_OVERLAP_REPAIR_SQL = """
FROM ledger_lines l WHERE NOT EXISTS (
    FROM (SELECT DISTINCT chunk_from, chunk_to FROM ledger_lines) later
    WHERE (later.chunk_from, later.chunk_to) > (l.chunk_from, l.chunk_to)
        AND l.paid_on BETWEEN l.chunk_from AND l.chunk_to
        AND l.paid_on BETWEEN later.chunk_from AND later.chunk_to
)
"""


def ledger_provider_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the ledger and the provider for months present in both.

    A line is ``missing`` if its count is higher at the provider, and ``surplus`` if it is higher in
    the ledger. Lines have no primary key, so a correction appears as one of each. Any month in the
    result should be reloaded.
    """
    provider_lines = read_input(spark, data_dir, "provider_lines")
    return quality.reconcile(read_input_ledger(spark, data_dir), provider_lines)


LEDGER_PROVIDER_RECONCILE_SQL = f"""
WITH lines AS (
    SELECT part_month, {LINE_FIELDS}, true AS stored FROM ({STORED_LINES_SQL})
    UNION ALL
    SELECT part_month, {LINE_FIELDS}, false FROM ({TYPED_LINES_SQL})
), counts AS (
    SELECT part_month, {LINE_FIELDS}, count(*) FILTER (stored) AS stored_count,
        count(*) FILTER (NOT stored) AS provider_count
    FROM (FROM lines QUALIFY count(DISTINCT stored) OVER (PARTITION BY part_month) = 2)
    GROUP BY ALL
)
SELECT *, if(provider_count > stored_count, 'missing', 'surplus') AS status
FROM counts WHERE stored_count <> provider_count
"""


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving lines by publication date.

    A line is late if it is booked before the high-water mark (``mark``), the latest booking date
    already published. Reloading that month recovers some late lines; ``earlier_month_lines`` need a
    longer lookback window, given by ``max_days_late``.
    """
    return quality.late_lines(read_input(spark, data_dir, "provider_lines"))


LATE_LINE_AUDIT_SQL = f"""
WITH lines AS (
    SELECT *, make_timestamp(epoch_us(published_at))::DATE AS published_on FROM ({TYPED_LINES_SQL})
), days AS (
    SELECT published_on, max(booked_on) AS latest FROM lines GROUP BY ALL
), marks AS (
    SELECT published_on,
        (SELECT max(latest) FROM days earlier WHERE earlier.published_on < d.published_on) AS mark
    FROM days d
)
SELECT published_on, mark, count(*) AS line_count, count(*) FILTER (booked_on < mark) AS late_lines,
    count(*) FILTER (booked_on < date_trunc('month', mark)) AS earlier_month_lines,
    coalesce(sum(amount) FILTER (booked_on < mark), 0) AS late_amount,
    coalesce(max(mark - booked_on) FILTER (booked_on < mark), 0)::INT AS max_days_late
FROM lines JOIN marks USING (published_on) GROUP BY ALL
"""


def buyer_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of months in which a buyer has no lines, which may indicate missing exports.

    Line counts for the adjacent months help distinguish missing data from a buyer with infrequent
    payments.
    """
    return quality.find_month_gaps(read_input_ledger(spark, data_dir))


BUYER_MONTH_GAPS_SQL = """
WITH months AS (
    SELECT buyer, date_trunc('month', paid_on) AS month, count(*) AS lines FROM ledger_lines
    WHERE buyer IS NOT NULL AND paid_on IS NOT NULL GROUP BY ALL
)
SELECT a.buyer, (a.month + INTERVAL 1 MONTH)::DATE AS gap_from,
    (b.month - INTERVAL 1 MONTH)::DATE AS gap_to,
    (date_diff('month', a.month, b.month) - 1)::INT AS month_count,
    a.lines AS lines_before, b.lines AS lines_after
FROM months a ASOF JOIN months b ON a.buyer = b.buyer AND a.month < b.month
WHERE month_count > 0
"""


def repeated_invoice_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments: invoices with the same total paid on multiple dates.

    ``excess`` is the overpayment after subtracting refunds of exactly that total. Identical lines
    on the same date count as one payment.
    """
    return quality.find_duplicate_payments(read_input_ledger(spark, data_dir))


REPEATED_INVOICE_PAYMENTS_SQL = """
WITH payments AS (
    SELECT buyer, vendor, invoice_no, paid_on, round(sum(amount), 2) AS total FROM ledger_lines
    WHERE buyer IS NOT NULL AND vendor IS NOT NULL AND paid_on IS NOT NULL AND invoice_no <> ''
    GROUP BY ALL
), repeats AS (
    SELECT buyer, vendor, invoice_no, min(paid_on) AS first_paid_on, max(paid_on) AS last_paid_on,
        total, count(*)::INT AS payment_count
    FROM payments GROUP BY ALL
)
SELECT p.*, coalesce(r.payment_count, 0) AS refund_count,
    p.total * greatest(0, p.payment_count - 1 - refund_count) AS excess
FROM repeats p LEFT JOIN (SELECT * REPLACE (-total AS total) FROM repeats) r
    USING (buyer, vendor, invoice_no, total)
WHERE p.total > 0 AND p.payment_count > 1
"""
