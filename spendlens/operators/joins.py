"""Skew-aware joins of ledger lines to saved views, where a single view may match every line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from spendlens.storage.lookup import count_keys, join_salted
from spendlens.storage.scratch import estimate_size_bytes

MAX_VIEW_BYTES = 10 * 1024**2


def join_views(rows: DataFrame, views: DataFrame, *on: str) -> DataFrame:
    """Inner-join rows to views.

    If the views are too large to broadcast, use a salted join that replicates each view according
    to its share of the rows. Computing those shares costs a second scan of the rows' join keys.
    """
    if estimate_size_bytes(views) <= MAX_VIEW_BYTES:
        return rows.join(broadcast(views), list(on))
    return join_salted(rows, views, on, count_keys(rows, on))
