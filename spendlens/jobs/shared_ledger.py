"""Merge loads with arbitrary date ranges and ids into one shared ledger.

Each line stores its booking date and the provider's ids, so a load can replace exactly the lines
it covers, even in a month partition shared with other loads.
"""

from datetime import date

from pyspark.sql import DataFrame

from spendlens.functions.dates import validate_date_range, expand_to_full_months
from spendlens.operators.availability import (
    build_request_calendar,
    parse_provider_lines,
    with_last_load,
)
from spendlens.operators.windows import invalid_requests
from spendlens.schema import FIELDS, ID_FIELDS
from spendlens.sources.inputs import create_input_row
from spendlens.storage.ledger import MonthlyLedger
from spendlens.storage.scratch import materialize, scratch_scope

# Stored in the table metadata instead of a load's ids, so jobs that overwrite full months reject this ledger.
_MULTI_LOAD_LABEL = "of several loads"


def merge_loads(
    ledger: MonthlyLedger, requests: DataFrame, provider_lines: DataFrame
) -> DataFrame:
    """Replace the lines covered by the requests with the provider's, and return the invalid requests.

    Each line gets the highest ``load_id`` among this run's requests that cover it. Only the requested
    month partitions are read and rewritten. They are committed atomically, so reruns are safe.
    """
    if ledger.exists() and ledger.table.notes().get("ids") != _MULTI_LOAD_LABEL:
        raise ValueError(
            f"{ledger.path} does not know its lines' ids; start a new ledger"
        )
    with scratch_scope(ledger.spark):
        calendar = materialize(build_request_calendar(requests))
        months = calendar.selectExpr("collect_set(month)").first()[0]
        first_day, last_day = expand_to_full_months(
            min(months, default=date.max), max(months, default=date.min)
        )
        lines_in_range = provider_lines.filter(
            f"booked_on BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
        )
        matched_lines = with_last_load(lines_in_range, calendar).filter(
            "last_load IS NOT NULL"
        )
        lines = parse_provider_lines(matched_lines).selectExpr(
            *FIELDS,
            "booked_on AS chunk_from",
            "booked_on AS chunk_to",
            "booked_on",
            *ID_FIELDS,
            "last_load AS load_id",
        )
        if ledger.exists():
            retained_lines = with_last_load(ledger.table.read(months), calendar).filter(
                "last_load IS NULL"
            )
            lines = lines.union(retained_lines.select(*lines.columns))
        ledger.replace_listed(lines, months, ids=_MULTI_LOAD_LABEL)
    return invalid_requests(requests)


def merge_load(
    ledger: MonthlyLedger,
    provider_lines: DataFrame,
    date_from: date | str,
    date_to: date | str,
    load_id: int,
    **ids: int | None,
) -> None:
    """Run ``merge_loads`` for a single request. Raises ``ValueError`` if the date range is invalid."""
    start, end = validate_date_range(date_from, date_to)
    values = {"load_id": load_id, "date_from": start, "date_to": end}
    merge_loads(
        ledger,
        create_input_row(ledger.spark, "load_requests", **values, **ids),
        provider_lines,
    )
