"""Payment-ledger analytics on Spark: load monthly exports, explore spend and flag anomalies."""

from spendlens.jobs.anomalies import build_anomalies
from spendlens.jobs.export_refresh import FileProvider, refresh_from_exports
from spendlens.jobs.loads import load_range, run_loads
from spendlens.jobs.refresh import backfill, refresh, reload_range, update
from spendlens.jobs.shared_ledger import merge_load, merge_loads
from spendlens.operators.anomalies import Limits, find_anomalies
from spendlens.pages import Drilldown, Explorer, FlagBrowser, Report
from spendlens.session import build_session
from spendlens.sources.downloads import recorded_fetcher, url_fetcher
from spendlens.sources.providers import ExportError, ServiceProvider, TableProvider
from spendlens.storage.ledger import MonthlyLedger, read_ledger
from spendlens.storage.scratch import scratch_scope
from spendlens.storage.table import Table

__all__ = [
    "Drilldown",
    "Explorer",
    "ExportError",
    "FileProvider",
    "FlagBrowser",
    "Limits",
    "MonthlyLedger",
    "Report",
    "ServiceProvider",
    "Table",
    "TableProvider",
    "backfill",
    "build_anomalies",
    "build_session",
    "find_anomalies",
    "load_range",
    "merge_load",
    "merge_loads",
    "read_ledger",
    "recorded_fetcher",
    "refresh",
    "refresh_from_exports",
    "reload_range",
    "run_loads",
    "scratch_scope",
    "update",
    "url_fetcher",
]
