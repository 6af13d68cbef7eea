"""Streaming jobs that incrementally maintain totals and anomaly flags.

Lines can be published months late and must still be counted, so there is no watermark. The tables
are hash-bucketed. Each batch reads and rewrites only the affected buckets, and superseded files
are deleted a few batches later.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators.anomalies import (
    FLAG_COLUMNS,
    FLAG_KEY,
    SERIES_KEY,
    YEARLY_COLUMNS,
    Limits,
    flag_anomalous_years,
    yearly_totals,
)
from spendlens.operators.availability import parse_provider_lines
from spendlens.operators.reports import report_totals
from spendlens.storage.table import BucketedTable
from spendlens.streaming.runner import (
    NUM_BUCKETS,
    GRACE_BATCHES,
    cached,
    is_batch_pending,
    start,
)

_GROUP_KEYS = ["year", "buyer", "category"]


def maintain_report_totals(
    provider_lines: DataFrame,
    folder: str,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Keep the ``totals`` table in sync with ``report_totals`` over all lines published so far."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        # The batch contains the full aggregate for each changed group, so the upsert is idempotent.
        totals_table = BucketedTable(
            batch_df.sparkSession, f"{folder}/totals", _GROUP_KEYS, buckets
        )
        with cached(batch_df) as updates_df:
            totals_table.merge(
                updates_df, updates_df.select(*_GROUP_KEYS), batch_id=batch_id
            )
        totals_table.clean_up(GRACE_BATCHES)

    running_totals = report_totals(parse_provider_lines(provider_lines))
    return start(running_totals, folder, upsert, every, output_mode="update")


def maintain_flags(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
    limits: Limits = Limits(),
) -> StreamingQuery:
    """Incrementally update the ``yearly`` and ``flags`` tables to match a full rebuild.

    A new line can shift its series' median, which can set or clear a flag in any year. Every
    series in a batch is therefore rescored from its yearly totals; other series are unchanged.
    """

    def rescore(batch_df: DataFrame, batch_id: int) -> None:
        yearly_table = BucketedTable(
            batch_df.sparkSession, f"{folder}/yearly", SERIES_KEY, buckets
        )
        flags_table = BucketedTable(
            batch_df.sparkSession, f"{folder}/flags", SERIES_KEY, buckets
        )
        with cached(yearly_totals(batch_df).select(*YEARLY_COLUMNS)) as delta_df:
            changed_keys = delta_df.select(*SERIES_KEY)
            changed_buckets = yearly_table.partitions_of(delta_df)
            if is_batch_pending(yearly_table, batch_id):
                combined_df = (
                    yearly_table.read(changed_buckets).union(delta_df)
                    if yearly_table.exists()
                    else delta_df
                )
                totals = combined_df.groupBy(*FLAG_KEY).agg(
                    expr("sum(actual_real) AS actual_real")
                )
                yearly_table.replace_partitions(
                    totals, changed_buckets, batch_id=batch_id
                )
            history_df = yearly_table.read(changed_buckets).join(
                changed_keys, SERIES_KEY, "left_semi"
            )
            rescored_df = flag_anomalous_years(history_df, limits).select(*FLAG_COLUMNS)
            flags_table.merge(rescored_df, changed_keys, batch_id=batch_id)
        for table in (yearly_table, flags_table):
            table.clean_up(GRACE_BATCHES)

    return start(lines, folder, rescore, every)
