"""Refresh the monthly ledger from export files, for one request or a table of recurring requests.

This wraps the load pipeline in the provider interface, so ``refresh``, ``update``,
``reload_range`` and ``backfill`` all reuse raw files, cache downloads and support fallbacks.
"""

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.dates import as_date, validate_date_range
from spendlens.jobs.loads import add_chunk_bounds, run_range, build_single_load
from spendlens.jobs.refresh import high_water_mark, refresh
from spendlens.sources.downloads import Fetcher
from spendlens.sources.providers import ExportError, ServiceProvider
from spendlens.storage.ledger import MonthlyLedger
from spendlens.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileProvider:
    """Provider that runs ``requests`` over a date range, storing downloads and a log in ``folder``.

    Requests need ``load_id``, ``force_download`` and any ID filters. Their lines must not overlap.
    """

    requests: DataFrame
    raw_files: DataFrame
    fetch: Fetcher
    folder: str
    ids: dict[str, int | None] = field(default_factory=dict)

    @classmethod
    def for_ids(
        cls,
        spark: SparkSession,
        fetch: Fetcher,
        folder: str,
        raw_dir: str | None = None,
        fallback_workbook: str | None = None,
        force_download: bool = False,
        **ids: int | None,
    ) -> "FileProvider":
        """Create a provider for a single request, with the same options as ``load_range``."""
        raw_dir = raw_dir or f"{folder}/raw"
        load_inputs = build_single_load(
            spark, raw_dir, fallback_workbook, force_download, **ids
        )
        return cls(*load_inputs, fetch, folder, ids)

    def earliest(
        self, start: date | str, end: date | str, exact: bool = False
    ) -> date | None:
        """Return the earliest date with data, which is only available from the export service."""
        service = ServiceProvider(self.requests.sparkSession, self.fetch, **self.ids)
        return service.earliest(start, end, exact)

    def export(self, start: date, end: date) -> DataFrame:
        """Return lines for all requests or raise ``ExportError``. Downloads are kept either way."""
        lines = run_range(
            self.requests, self.raw_files, self.fetch, self.folder, start, end
        )
        return add_chunk_bounds(lines, start, end)

    def failures(self) -> DataFrame:
        """Return the latest run's failed requests, with their window labels and failure reasons."""
        run_log = Table(self.requests.sparkSession, f"{self.folder}/run_log")
        failed = run_log.read().filter(
            f"run_no = {run_log.version()} AND status = 'failed'"
        )
        return failed.select("load_id", "failed_label", "reason")


def refresh_from_exports(
    ledger: MonthlyLedger,
    provider: FileProvider,
    end: date | str,
    start: date | str | None = None,
    first_export: date | str | None = None,
) -> bool:
    """Overwrite the ledger's monthly partitions up to ``end`` and return whether it was refreshed.

    Begin at the month of ``start``, falling back to the high-water mark (latest stored payment),
    then ``first_export``. A month missing one buyer's lines would look like a drop in spending, so
    if any request fails or all are empty, log a warning and leave the ledger unchanged.
    """
    if start is not None:
        start, end = validate_date_range(start, end)
    start = start or high_water_mark(ledger.read_or_empty()).first()[0] or first_export
    if start is None or (start := as_date(start).replace(day=1)) > as_date(end):
        return False
    try:
        refresh(ledger, provider, end, start)
    except ExportError as error:
        log.warning("%s was not refreshed: %s", ledger.path, error)
        return False
    return True
