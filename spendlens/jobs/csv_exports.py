"""CSV exports of drill-downs and anomaly views. Each reads back and returns the written records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from spendlens.functions.formatting import format_amount
from spendlens.operators.anomaly_views import (
    DISPLAY_COLUMNS,
    ranking_order,
    get_view_flags,
)
from spendlens.operators.drilldown import get_export_lines
from spendlens.operators.ranking import range_sort
from spendlens.schema import EXPORT_HEADERS, NAME_FIELDS
from spendlens.sources.csv_export import number_records, read_csv_exports, write_exports

_LINE_RECORD_SCHEMA = (
    "paid_text string, buyer string, vendor string, category string, invoice_no string, "
    "amount_text string"
)


def export_drilldowns(
    ledger: DataFrame, views: DataFrame, path: str, format_amounts: bool = True
) -> DataFrame:
    """Export each view's lines, newest first, using the provider's column headers.

    ``format_amounts`` rounds and adds thousands separators; disable it for files to be re-ingested.
    """
    sort_keys = ["view_id", desc_nulls_last("paid_on")]
    lines = range_sort(get_export_lines(ledger, views), sort_keys)
    if format_amounts:
        lines = lines.withColumn("amount", format_amount("amount"))
    write_exports(lines, views, path, EXPORT_HEADERS)
    return read_csv_exports(ledger.sparkSession, path, _LINE_RECORD_SCHEMA)


def export_anomalies(flags: DataFrame, views: DataFrame, path: str) -> DataFrame:
    """Export all flags for each view in ranking order, with numbers at full precision."""
    ranked = range_sort(get_view_flags(flags, views), ["view_id", *ranking_order()])
    export_df = ranked.select("view_id", *DISPLAY_COLUMNS)
    write_exports(
        export_df, views, path, {name: EXPORT_HEADERS[name] for name in NAME_FIELDS}
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in export_df.drop("view_id").dtypes
    )
    records = number_records(read_csv_exports(flags.sparkSession, path, schema))
    return records.fillna("", NAME_FIELDS).select("view_id", "pos", *DISPLAY_COLUMNS)
