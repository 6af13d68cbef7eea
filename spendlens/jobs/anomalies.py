"""Materialize the anomaly tables so they can be queried without scanning the ledger."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, struct

from spendlens.operators.anomalies import (
    FLAG_COLUMNS,
    FLAG_KEY,
    YEARLY_COLUMNS,
    Limits,
    flag_anomalous_years,
    yearly_totals,
)
from spendlens.storage.ledger import MonthlyLedger, read_ledger
from spendlens.storage.scratch import materialize
from spendlens.storage.table import Table

log = logging.getLogger(__name__)

# Totals that differ by no more than half a cent count as unchanged.
TOLERANCE = 0.005


class AnomalyTables(NamedTuple):
    """The stored yearly totals and flags, with their row counts."""

    yearly: DataFrame
    flags: DataFrame
    yearly_rows: int
    flag_rows: int


def build_anomalies(
    spark: SparkSession,
    ledger_path: str,
    yearly_path: str,
    flags_path: str,
    limits: Limits = Limits(),
    from_year: int | None = None,
) -> AnomalyTables:
    """Overwrite the yearly totals and flags tables using a single scan of the ledger.

    Pass ``from_year`` for an incremental build if earlier years are unchanged since the last build.
    Their stored totals are reused without reading their lines. All years are always rescored.
    """
    yearly_table = Table(spark, yearly_path)
    flag_table = Table(spark, flags_path)
    ledger_stamp = Table(spark, ledger_path).stamp()
    lines = read_ledger(spark, ledger_path)
    if from_year is None:
        totals = yearly_totals(lines).select(*YEARLY_COLUMNS)
    else:
        recent_totals = yearly_totals(
            lines.filter(col("paid_on") >= date(from_year, 1, 1))
        )
        historical_totals = yearly_table.read().filter(col("year") < from_year)
        totals = historical_totals.unionByName(recent_totals.select(*YEARLY_COLUMNS))
    yearly_rows = _overwrite_table(yearly_table, totals, ledger=ledger_stamp)

    yearly = yearly_table.read()
    flag_rows = _overwrite_table(
        flag_table, flag_anomalous_years(yearly, limits).select(*FLAG_COLUMNS)
    )
    log.info("Stored %d yearly totals and %d flags", yearly_rows, flag_rows)
    return AnomalyTables(yearly, flag_table.read(), yearly_rows, flag_rows)


def _overwrite_table(table: Table, rows: DataFrame, **metadata) -> int:
    """Overwrite a table and return the row count observed during the write."""
    observation = Observation()
    table.overwrite(rows.observe(observation, expr("count(*) AS rows")), **metadata)
    return observation.get["rows"]


def totals_are_current(ledger: MonthlyLedger, yearly_path: str) -> bool:
    """Check whether the yearly table was built from the current ledger version."""
    source_stamp = Table(ledger.spark, yearly_path).notes().get("ledger")
    return source_stamp is not None and source_stamp == ledger.table.stamp()


def merge_flags(flag_table: Table, new_flags: DataFrame) -> DataFrame:
    """Sync the stored flags with ``new_flags`` and return each flag's change status.

    ``status`` is ``new``, ``withdrawn``, ``changed`` or ``same``. The write is skipped if there
    are no differences.
    """
    old = flag_table.read().select(*FLAG_KEY, struct(*FLAG_COLUMNS).alias("old"))
    new = new_flags.select(*FLAG_KEY, struct(*FLAG_COLUMNS).alias("new"))
    joined = materialize(old.join(new, FLAG_KEY, "full"))

    changes = joined.filter("NOT old <=> new")
    if not changes.isEmpty():
        flag_table.merge(
            changes.filter("new IS NOT NULL").select("new.*"), changes.select(*FLAG_KEY)
        )

    status_expr = f"""CASE
        WHEN old IS NULL THEN 'new'
        WHEN new IS NULL THEN 'withdrawn'
        WHEN abs(new.actual_real - old.actual_real) > {TOLERANCE}
            OR abs(new.prior_real - old.prior_real) > {TOLERANCE} THEN 'changed'
        ELSE 'same'
    END"""
    return joined.selectExpr(
        *FLAG_KEY,
        f"{status_expr} AS status",
        "old.actual_real AS old_actual",
        "old.anomaly_score AS old_score",
        "new.actual_real AS new_actual",
        "new.anomaly_score AS new_score",
    )
