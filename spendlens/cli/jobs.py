"""Commands that load data and publish tables."""

from argparse import Namespace
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.cli.options import (
    FILE_OPTION_NAMES,
    LIMIT_OPTION_NAMES,
    PROVIDER_OPTION_NAMES,
    SERVICE_OPTION_NAMES,
    Command,
)
from spendlens.jobs import refresh
from spendlens.jobs.anomalies import AnomalyTables, build_anomalies
from spendlens.jobs.export_refresh import FileProvider
from spendlens.jobs.loads import load_range
from spendlens.jobs.shared_ledger import merge_load, merge_loads
from spendlens.operators.anomalies import Limits
from spendlens.schema import ID_FIELDS, INPUT_SCHEMAS
from spendlens.sources.downloads import Fetcher, url_fetcher
from spendlens.sources.providers import (
    ExportError,
    Provider,
    ServiceProvider,
    TableProvider,
)
from spendlens.storage.ledger import MonthlyLedger
from spendlens.streaming import STREAMS, watch


def _get_id_filters(args: Namespace) -> dict[str, int | None]:
    return {name: getattr(args, name) for name in ID_FIELDS}


def _build_limits(args: Namespace) -> Limits:
    return Limits(**{limit.name: getattr(args, limit.name) for limit in fields(Limits)})


def _build_fetcher(args: Namespace) -> Fetcher:
    if not args.url:
        raise ValueError("Give the export service's --url")
    return url_fetcher(args.url, args.connections)


def _build_provider(spark: SparkSession, args: Namespace) -> Provider:
    if bool(args.url) == bool(args.provider_table):
        raise ValueError("Give either --url or --provider-table")
    file_options = (args.raw_dir, args.fallback_workbook, args.force)
    if args.exports:
        return FileProvider.for_ids(
            spark,
            _build_fetcher(args),
            args.exports,
            *file_options,
            **_get_id_filters(args),
        )
    if any(file_options):
        raise ValueError("Give a folder as --exports to work with export files")
    if args.url:
        return ServiceProvider(spark, _build_fetcher(args), **_get_id_filters(args))
    return TableProvider(
        _read_input_table(spark, args.provider_table, "provider_lines"),
        **_get_id_filters(args),
    )


def _read_input_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def _build_ledger_and_provider(
    spark: SparkSession, args: Namespace
) -> tuple[MonthlyLedger, Provider]:
    provider = _build_provider(spark, args)
    ledger = MonthlyLedger(spark, args.ledger)
    if args.adopt and not ledger.exists():
        ledger.adopt(args.adopt)
    return ledger, provider


def _find_earliest_date(
    provider: Provider, args: Namespace, exact: bool = False
) -> date:
    earliest_date = provider.earliest(args.search_from, args.end, exact)
    if earliest_date is None:
        raise ExportError(
            f"The provider has no data from {args.search_from} to {args.end}"
        )
    return earliest_date


def _format_row_counts(tables: AnomalyTables) -> str:
    return f"{tables.yearly_rows} yearly totals, {tables.flag_rows} flags"


def _run_earliest(spark: SparkSession, args: Namespace) -> date:
    """Find the provider's first month or day with data."""
    return _find_earliest_date(_build_provider(spark, args), args, args.exact)


def _run_load(spark: SparkSession, args: Namespace) -> str:
    """Load a range from raw files and downloads. Without --from, start at the first month."""
    fetcher = _build_fetcher(args)
    lines = load_range(
        spark,
        args.start
        or _find_earliest_date(
            ServiceProvider(spark, fetcher, **_get_id_filters(args)), args
        ),
        args.end,
        fetcher,
        args.folder,
        args.raw_dir,
        args.fallback_workbook,
        args.force,
        MonthlyLedger(spark, args.into) if args.into else None,
        **_get_id_filters(args),
    )
    return f"{lines.count()} lines in {args.folder}/ledgers"


def _run_merge(spark: SparkSession, args: Namespace) -> str:
    """Merge loads for arbitrary date ranges and IDs into a shared ledger."""
    if not args.provider_table or bool(args.requests) == bool(args.start):
        raise ValueError("Give --provider-table, and either --requests or --from")
    ledger = MonthlyLedger(spark, args.ledger)
    invalid_count = 0
    lines = _read_input_table(spark, args.provider_table, "provider_lines")
    if args.requests:
        invalid_count = merge_loads(
            ledger, _read_input_table(spark, args.requests, "load_requests"), lines
        ).count()
    else:
        merge_load(
            ledger,
            lines,
            args.start,
            args.end,
            ledger.table.version() + 1,
            **_get_id_filters(args),
        )
    return f"{ledger.read().count()} lines in {args.ledger}, {invalid_count} invalid requests"


def _run_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the ledger from the provider's first month, or resume an interrupted run."""
    ledger = MonthlyLedger(spark, args.ledger)
    provider = _build_provider(spark, args)
    windows = refresh.backfill(
        ledger, provider, args.end, args.search_from, args.search_to
    )
    return windows.orderBy("window_label")


def _run_reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the monthly partitions in a date range."""
    if args.start is None:
        raise ValueError("Give the first day to reload as --from")
    months = refresh.reload_range(
        *_build_ledger_and_provider(spark, args), args.start, args.end
    )
    return months.orderBy("part_month")


def _run_refresh(spark: SparkSession, args: Namespace) -> str:
    """Bring the ledger up to date."""
    ledger, provider = _build_ledger_and_provider(spark, args)
    start = refresh.refresh(ledger, provider, args.end, args.start, args.search_from)
    return f"Loaded {start} to {args.end}" if start else "Nothing to load"


def _run_update(spark: SparkSession, args: Namespace) -> str:
    """Bring the ledger up to date and rebuild the anomaly tables."""
    tables = refresh.update(
        *_build_ledger_and_provider(spark, args),
        args.end,
        args.yearly,
        args.flags,
        args.start,
        args.search_from,
        _build_limits(args),
    )
    return _format_row_counts(tables)


def _run_anomalies(spark: SparkSession, args: Namespace) -> str:
    """Rebuild the anomaly tables."""
    return _format_row_counts(
        build_anomalies(
            spark, args.ledger, args.yearly, args.flags, _build_limits(args)
        )
    )


def _run_stream(spark: SparkSession, args: Namespace) -> str:
    """Incrementally update a table as new files arrive in a directory."""
    input_name, start_stream = STREAMS[args.job]
    stream_options = {"limits": _build_limits(args)} if args.job == "flags" else {}
    if args.buckets and args.job not in ("files", "lines"):
        stream_options["buckets"] = args.buckets
    query = start_stream(
        watch(spark, args.source, input_name), args.folder, args.every, **stream_options
    )
    query.awaitTermination()
    return f"{args.folder} has caught up with {args.source}"


COMMANDS = {
    "earliest": Command(_run_earliest, f"{PROVIDER_OPTION_NAMES} search-from to exact"),
    "load": Command(
        _run_load,
        f"folder into {SERVICE_OPTION_NAMES} from to search-from {FILE_OPTION_NAMES}",
    ),
    "merge": Command(
        _run_merge, "ledger provider-table requests from to org-id vendor-id type-id"
    ),
    "backfill": Command(
        _run_backfill, f"ledger {PROVIDER_OPTION_NAMES} to search-from search-to"
    ),
    "reload": Command(_run_reload, f"ledger {PROVIDER_OPTION_NAMES} from to adopt"),
    "refresh": Command(
        _run_refresh, f"ledger {PROVIDER_OPTION_NAMES} from to search-from adopt"
    ),
    "update": Command(
        _run_update,
        f"ledger yearly flags {PROVIDER_OPTION_NAMES} from to search-from adopt {LIMIT_OPTION_NAMES}",
    ),
    "anomalies": Command(_run_anomalies, f"ledger yearly flags {LIMIT_OPTION_NAMES}"),
    "stream": Command(
        _run_stream, f"job source folder every buckets {LIMIT_OPTION_NAMES}"
    ),
}
