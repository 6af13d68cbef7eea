"""CLI options, declared once and referenced by name from each command."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from spendlens.functions.dates import SEARCH_START, as_date
from spendlens.operators.anomalies import Limits
from spendlens.operators.anomaly_views import SORTABLE_COLUMNS
from spendlens.operators.drilldown import CHILD_DIMS
from spendlens.plans import catalog
from spendlens.schema import NAME_FIELDS
from spendlens.streaming import STREAMS


class Command(NamedTuple):
    """A command's handler, option names and ``--show`` choices."""

    run: Callable[[SparkSession, Namespace], object]
    options: str
    shows: str = ""


_DEFAULT_HELP = "default: %(default)s"
_LIMIT_OPTIONS = {
    limit.name.replace("_", "-"): {
        "type": limit.type,
        "default": limit.default,
        "help": _DEFAULT_HELP,
    }
    for limit in fields(Limits)
}

OPTIONS = {
    # Table and directory paths
    "ledger": {"required": True, "help": "where the ledger is stored"},
    "yearly": {"required": True, "help": "where the yearly totals are stored"},
    "flags": {"required": True, "help": "where the flags are stored"},
    "folder": {"required": True, "help": "where the job keeps its tables"},
    "exports": {
        "help": "where to keep downloads and their log, so that a later run reuses them"
    },
    "into": {"help": "a ledger in which the loaded lines also replace their days"},
    "adopt": {
        "help": "an existing Parquet ledger to start from, which is not copied or changed"
    },
    "fixes": {
        "help": "a Parquet table of bad_name and good_name, for the names that are shown"
    },
    "history": {
        "help": "where the yearly totals are stored, to show each flag's history"
    },
    "export": {"help": "write all rows as CSV to this new folder"},
    # Provider
    "url": {
        "help": "the export service's address, or a template such as file:///m/{window_label}"
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": f"downloads at a time ({_DEFAULT_HELP})",
    },
    "provider-table": {
        "help": "a Parquet table of the provider's lines, in place of --url"
    },
    "org-id": {"type": int, "help": "only this buyer"},
    "vendor-id": {"type": int, "help": "only this vendor"},
    "type-id": {"type": int, "help": "only this category"},
    # Load range and inputs
    "from": {"dest": "start", "type": as_date, "help": "the first day, as yyyy-MM-dd"},
    "to": {
        "dest": "end",
        "type": as_date,
        "default": date.today(),
        "help": "default: today",
    },
    "search-from": {"type": as_date, "default": SEARCH_START, "help": _DEFAULT_HELP},
    "search-to": {"type": as_date, "help": "where the search for the first month ends"},
    "exact": {"action": "store_true", "help": "find the day rather than the month"},
    "raw-dir": {"help": "exports that are already there, named payments_LABEL.SUFFIX"},
    "fallback-workbook": {
        "help": "an XLSX file to load if the first month fails or is empty"
    },
    "force": {"action": "store_true", "help": "download months that are already there"},
    "requests": {
        "help": "a Parquet table of load requests, in place of one range and its ids"
    },
    # Anomaly thresholds
    **_LIMIT_OPTIONS,
    # Streaming
    "job": {"required": True, "choices": STREAMS},
    "source": {
        "required": True,
        "help": "the folder in which new Parquet files appear",
    },
    "every": {
        "help": "keep running at an interval such as '5 minutes', rather than catch up once"
    },
    "buckets": {
        "type": int,
        "help": "in how many buckets a new job keeps tables that it rewrites",
    },
    # Predefined queries
    "query": {"required": True, "choices": sorted(catalog()), "metavar": "NAME"},
    "data": {
        "required": True,
        "help": "the folder that holds each input as NAME.parquet",
    },
    "out": {"help": "publish the result as a table here, rather than print it"},
    # Filtering, sorting and pagination
    "year": {"type": int},
    "buyer": {},
    "vendor": {},
    "category": {},
    "parent-dim": {"choices": NAME_FIELDS, "default": "buyer"},
    "parent-value": {},
    "child-dim": {"choices": CHILD_DIMS},
    "child-value": {},
    "direction": {"choices": ["increase", "decrease"]},
    "dim": {"choices": NAME_FIELDS, "default": "category"},
    "dim-value": {},
    "sort-by": {
        "choices": SORTABLE_COLUMNS,
        "help": "show all flags in the order of this column",
    },
    "descending": {"action": "store_true"},
    "mode": {"choices": ["by_buyer", "by_category"], "default": "by_buyer"},
    "text": {"required": True},
    "page": {"type": int, "default": 1},
    "page-size": {"type": int},
    "rows": {
        "type": int,
        "default": 500,
        "help": f"how many rows to print ({_DEFAULT_HELP})",
    },
}

LIMIT_OPTION_NAMES = " ".join(_LIMIT_OPTIONS)
SERVICE_OPTION_NAMES = "url connections org-id vendor-id type-id"
FILE_OPTION_NAMES = "raw-dir fallback-workbook force"
PROVIDER_OPTION_NAMES = (
    f"{SERVICE_OPTION_NAMES} provider-table exports {FILE_OPTION_NAMES}"
)
PAGING_OPTION_NAMES = "page page-size rows"
