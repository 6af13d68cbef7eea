"""Find the earliest available data for many requests, for providers that only support exports."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spendlens.operators.windows import WINDOW_KEY, validate_requests, plan_downloads
from spendlens.sources.downloads import Fetcher
from spendlens.sources.exports import read_exports
from spendlens.sources.landing import land_responses
from spendlens.storage.scratch import (
    materialize,
    materialize_for_join,
    scratch_scope,
    ensure_parallelism,
)


def probe_first_windows(
    requests: DataFrame, raw_files: DataFrame, fetch: Fetcher
) -> DataFrame:
    """Find each request's first non-empty window by parsing its export files.

    The ``status`` is ``found``, ``no_data``, ``invalid_range`` or ``failed``. ``failed`` means an
    earlier window could not be fetched or read and may contain data; that window is returned.

    Uses exponential search: each request probes its first month and, while the results are empty,
    the next two, then four, and so on. A request fetches fewer than twice the months it needs.
    """
    with scratch_scope(requests.sparkSession) as persist_result:
        month_no = expr("row_number() OVER (PARTITION BY load_id ORDER BY start_date)")
        pending = materialize(
            plan_downloads(requests, raw_files).withColumn("month_no", month_no)
        )
        batch_results = []
        for batch_no in count(1):
            is_in_batch = col("month_no") < 2**batch_no
            batch_results.append(
                materialize(
                    _find_first_nonempty_window(
                        pending.filter(is_in_batch), raw_files, fetch
                    )
                )
            )
            pending = materialize(
                pending.filter(~is_in_batch).join(
                    batch_results[-1], "load_id", "left_anti"
                )
            )
            if pending.isEmpty():
                break
        status_expr = """CASE
            WHEN problem IS NOT NULL THEN 'invalid_range'
            WHEN first IS NULL THEN 'no_data'
            WHEN first.status = 'ok' THEN 'found'
            ELSE 'failed'
        END AS status"""
        first_windows = reduce(lambda acc, df: acc.union(df), batch_results)
        outcomes = validate_requests(requests).join(first_windows, "load_id", "left")
        return persist_result(
            outcomes.selectExpr(
                "load_id", status_expr, "first.window_label", "first.start_date"
            )
        )


def _find_first_nonempty_window(
    windows: DataFrame, raw_files: DataFrame, fetch: Fetcher
) -> DataFrame:
    """Return each load's earliest window that is not known to be empty, if any, as ``first``."""
    file_columns = [*WINDOW_KEY, "file_name", "content"]
    cached = raw_files.join(
        materialize_for_join(windows.select("file_id", "window_label")), "file_id"
    )
    fetched = land_responses(fetch(windows.filter("action = 'download'"))).filter(
        "status = 'landed'"
    )
    parsed = read_exports(
        ensure_parallelism(
            cached.select(*file_columns).union(fetched.select(*file_columns))
        )
    )
    return (
        windows.join(
            parsed.select(*WINDOW_KEY, "status").distinct(), WINDOW_KEY, "left"
        )
        .filter("NOT status <=> 'empty'")
        .groupBy("load_id")
        .agg(expr("min(struct(start_date, window_label, status)) AS first"))
    )
