"""Ledger data sources, backed by a table of provider lines or the provider's export service."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spendlens.functions.dates import as_date, chunk_bounds, parse_window_label
from spendlens.operators.availability import parse_provider_lines
from spendlens.operators.scopes import filter_ledger
from spendlens.operators.windows import split_into_months
from spendlens.schema import FIELDS
from spendlens.sources.downloads import Fetcher
from spendlens.sources.exports import USABLE_STATUSES, read_exports
from spendlens.sources.inputs import create_input_row
from spendlens.sources.landing import land_responses
from spendlens.storage.scratch import materialize, ensure_parallelism


class ExportError(RuntimeError):
    """A window could not be downloaded or read, so nothing was published."""


class Provider(Protocol):
    """A source of monthly exports, filtered by the ``ids`` passed to its constructor."""

    ids: dict[str, int | None]

    def earliest(
        self, start: date | str, end: date | str, exact: bool = False
    ) -> date | None:
        """Return the first date with data in the range if ``exact``, else its window's start."""

    def export(self, start: date, end: date) -> DataFrame:
        """Return the range's typed lines, with month windows as ``chunk_from`` and ``chunk_to``."""


class TableProvider:
    """Serves exports from a table with the ``provider_lines`` input schema."""

    def __init__(self, provider_lines: DataFrame, **ids: int | None):
        self.lines = filter_ledger(provider_lines, **ids)
        self.ids = ids

    def earliest(
        self, start: date | str, end: date | str, exact: bool = False
    ) -> date | None:
        start = as_date(start)
        min_date = self._booked(start, as_date(end)).agg(F.min("booked_on")).first()[0]
        return (
            min_date
            if exact or min_date is None
            else max(min_date.replace(day=1), start)
        )

    def export(self, start: date, end: date) -> DataFrame:
        lines = parse_provider_lines(self._booked(start, end))
        return lines.select(*FIELDS, *chunk_bounds("booked_on", start, end))

    def _booked(self, start: date, end: date) -> DataFrame:
        return self.lines.filter(f"booked_on BETWEEN DATE '{start}' AND DATE '{end}'")


class ServiceProvider:
    """Downloads exports without retaining them. Raises ``ExportError`` if any window fails."""

    def __init__(self, spark: SparkSession, fetch: Fetcher, **ids: int | None):
        self.spark = spark
        self.fetch = fetch
        self.ids = ids

    def earliest(
        self, start: date | str, end: date | str, exact: bool = False
    ) -> date | None:
        """Probe months a year at a time, then each day of the first with data if ``exact``."""
        start, end = as_date(start), as_date(end)
        if start > end:
            return None
        for year in range(start.year, end.year + 1):
            request = self._request(
                max(start, date(year, 1, 1)), min(end, date(year, 12, 31))
            )
            window = self._first_with_data(request)
            if window and exact:
                day = expr("explode(sequence(date(date_from), date(date_to)))")
                daily_requests = self._request(*window).withColumn("day", day)
                bounds = dict.fromkeys(["date_from", "date_to"], expr("string(day)"))
                window = (
                    self._first_with_data(daily_requests.withColumns(bounds)) or window
                )
            if window:
                return window[0]
        return None

    def export(self, start: date, end: date) -> DataFrame:
        parsed = materialize(
            read_exports(ensure_parallelism(self._download(self._request(start, end))))
        )
        _raise_on_failure(parsed.filter(~col("status").isin(*USABLE_STATUSES)))
        chunk_from, chunk_to = parse_window_label("window_label")
        lines = parsed.filter("status = 'ok'")
        return lines.select(
            *FIELDS, chunk_from.alias("chunk_from"), chunk_to.alias("chunk_to"), "extra"
        )

    def _request(self, start: date, end: date) -> DataFrame:
        dates = {"date_from": str(start), "date_to": str(end)}
        return create_input_row(
            self.spark, "load_requests", load_id=0, **dates, **self.ids
        )

    def _download(self, requests: DataFrame) -> DataFrame:
        windows = split_into_months(requests)
        responses = windows.select("window_label").join(
            self.fetch(windows), "window_label", "left"
        )
        landed = materialize(land_responses(responses))
        _raise_on_failure(landed.filter("status != 'landed'"))
        return landed.select("window_label", "file_name", "content")

    def _first_with_data(self, requests: DataFrame) -> tuple[date, date] | None:
        non_empty = read_exports(self._download(requests)).filter("status != 'empty'")
        first_window = materialize(
            non_empty.select("window_label", "status").sort("window_label").limit(1)
        )
        _raise_on_failure(first_window.filter("status != 'ok'"))
        return first_window.select(*parse_window_label("window_label")).first()


def _raise_on_failure(failures: DataFrame) -> None:
    failure = failures.select("window_label", "status").orderBy("window_label").first()
    if failure:
        raise ExportError(
            f"The export of {failure.window_label} is unusable: {failure.status}"
        )
