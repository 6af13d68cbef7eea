"""Skew-tolerant sorting and row numbering for groups of any size.

A window function sends a whole group to one task, and one buyer or view can cover much of the
ledger. Windows are therefore used only on groups known to be small. Larger groups are
range-partitioned, and only small per-range aggregates are combined in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from spendlens.storage.scratch import (
    materialize,
    materialize_for_join,
    get_shuffle_partitions,
)

SortOrder = Sequence[Column | str]

# Maximum rows to number in a single window partition.
MAX_WINDOW_ROWS = 100_000


def range_sort(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows globally into range partitions of roughly equal size.

    The source partition ID breaks ties, so a heavily repeated sort key is also split across
    partitions, and the split is deterministic across task retries.
    """
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def materialize_sorted_ranges(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows and add their partition ID (``_range``) and consecutive IDs within it (``_serial``).

    Range boundaries are sampled, so the result is materialized to keep them stable for all readers.
    """
    return materialize(
        range_sort(rows, order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    largest_group: int | None = None,
) -> DataFrame:
    """Add each row's 1-based position in its group (``pos``) and the ``group_size``.

    ``group_cols`` must not contain nulls. ``largest_group`` is an upper bound on group size. If it
    is omitted, the rows are materialized and counted first, which also avoids recomputing them for
    range sampling.
    """
    if largest_group is None:
        rows = materialize(rows)
        max_count_row = rows.groupBy(*group_cols).count().orderBy(desc("count")).first()
        largest_group = max_count_row["count"] if max_count_row else 0
    if largest_group > MAX_WINDOW_ROWS:
        return number_rows_by_range(rows, group_cols, order_by)
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "group_size": F.count("*").over(group_window),
            "pos": F.row_number().over(ordered_window).cast("bigint"),
        }
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``pos``.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``count`` rows per partition
    before the shuffle. Above it, the same limit is applied explicitly. If the per-partition results
    are still too large for one task, they are merged in two stages.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salts = [spark_partition_id()] if count > threshold else []
    if count * num_partitions > MAX_WINDOW_ROWS:
        salts.append(spark_partition_id() % math.isqrt(num_partitions))
    for salt in salts:
        salted_rows = rows.withColumn("_origin", salt)
        rows = _top_n_by_window(
            salted_rows, [*group_cols, "_origin"], order_by, count
        ).drop("_origin", "pos")
    return _top_n_by_window(rows, group_cols, order_by, count)


def number_rows_by_range(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Number rows like ``number_rows``, for groups known to be large. Scans the input twice."""
    return number_materialized_ranges(
        materialize_sorted_ranges(rows, [*group_cols, *order_by]), group_cols
    )


def number_materialized_ranges(
    sorted_rows: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Number materialized rows like ``number_rows``, ordered by ``_range`` and then ``_serial``.

    A group's ``_serial`` values must be consecutive within a range. Only range counts are sorted.
    """
    group_window = Window.partitionBy(*group_cols)
    running_count = F.sum("_rows").over(group_window.orderBy("_range"))
    offsets = (
        sorted_rows.groupBy(*group_cols, "_range")
        .agg(expr("count(*) AS _rows"), expr("max(_serial) AS _last"))
        .select(
            *group_cols,
            "_range",
            (running_count - col("_last")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return (
        sorted_rows.join(materialize_for_join(offsets), [*group_cols, "_range"])
        .selectExpr("*", "_serial + _offset AS pos")
        .drop("_range", "_serial", "_offset")
    )


def _top_n_by_window(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("pos", row_number).filter(f"pos <= {count}")
