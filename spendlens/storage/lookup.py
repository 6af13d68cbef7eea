"""Skew-aware joins to a materialized lookup table, where one key may hold a third of the rows.

The lookup table is broadcast if it is small enough; otherwise hot keys are salted to spread them
across tasks. Spark's built-in skew handling is not enough, because it measures bytes and repeated
rows compress well.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, greatest, lit

from spendlens.storage.scratch import can_broadcast, get_shuffle_partitions

# A hot key must hold more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 100_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20


def count_keys(rows: DataFrame, join_cols: Sequence[str]) -> DataFrame:
    """Count rows per join key as ``line_count``, in the format ``join_lookup`` expects."""
    return rows.groupBy(*join_cols).agg(expr("count(*) AS line_count"))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_cols: Sequence[str],
    key_sizes: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup with few rows per key (inner, left, left semi or left anti).

    Falls back to ``join_salted`` if the lookup is too large to broadcast; only then is
    ``key_sizes`` used. It holds one ``line_count`` per key in ``rows``, including keys missing from
    the lookup. Estimates suffice, as they do not affect the result. If omitted, keys are counted.
    """
    if can_broadcast(lookup):
        return rows.join(lookup, list(join_cols), how)
    key_counts = count_keys(rows, join_cols) if key_sizes is None else key_sizes
    return join_salted(rows, lookup, join_cols, key_counts, how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    join_cols: Sequence[str],
    key_sizes: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join with salted hot keys, replicating the matching lookup rows once per salt.

    ``rows`` is scanned once. Salts derive from the partition ID, so they are stable across task
    retries. Null keys never match, so they can take any salt without replication.
    """
    join_cols = list(join_cols)
    has_null_key = " OR ".join(f"{name} IS NULL" for name in join_cols)
    hot_keys = _find_hot_keys(key_sizes, join_cols)

    def with_salts(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_salts", expr("array(0)"))
        joined = df.join(broadcast(hot_keys), join_cols, "left")
        return joined.withColumn("_salts", expr("nvl(_salts, array(0))"))

    salt_sql = f"if({has_null_key}, spark_partition_id(), _salts[spark_partition_id() % size(_salts)])"
    salted = with_salts(rows).withColumn("_salt", expr(salt_sql))
    replicated = with_salts(lookup).withColumn("_salt", explode("_salts"))
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_cols, "_salt"], how)
        .drop("_salt")
    )


def mark_bloom_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``_may_match``, which is false only for rows with no match in ``keys``.

    Uses a broadcast Bloom filter with one word per key, so ``rows`` is not shuffled. The false
    positive rate rises as more keys share a word. Both sides must have the same column types.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod({key_hash} >> 18, {BLOOM_FILTER_WORDS}) AS _word")
    bitmask = " | ".join(
        f"(1L << int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(word_index).agg(expr(f"bit_or({bitmask}) AS _bits"))
    return (
        rows.select("*", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
        .withColumn("_may_match", expr(f"(({bitmask}) & ~nvl(_bits, 0)) = 0"))
        .drop("_word", "_bits")
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop nearly all rows with no match in ``keys``, as a pre-filter for a shuffle join."""
    return mark_bloom_matches(rows, keys).filter("_may_match").drop("_may_match")


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to the materialized ``keys``, shuffling very few unmatched rows."""
    candidates = rows if can_broadcast(keys) else apply_bloom_filter(rows, keys)
    return _restore_column_order(
        join_lookup(candidates, keys, keys.columns, how="left_semi"), rows
    )


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` to the materialized ``keys``.

    If ``keys`` is too large to broadcast, ``rows`` is scanned twice so that only possible matches
    are shuffled.
    """
    if can_broadcast(keys):
        return _restore_column_order(rows.join(keys, keys.columns, "left_anti"), rows)
    marked = mark_bloom_matches(rows, keys)
    false_positives = join_lookup(
        marked.filter("_may_match"), keys, keys.columns, how="left_anti"
    )
    return (
        marked.filter("NOT _may_match").unionByName(false_positives).drop("_may_match")
    )


def _restore_column_order(joined: DataFrame, rows: DataFrame) -> DataFrame:
    return joined.select(
        *("`{}`".format(name.replace("`", "``")) for name in rows.columns)
    )


def _find_hot_keys(key_sizes: DataFrame, join_cols: list[str]) -> DataFrame | None:
    """Find keys that would fill more than a quarter of an average shuffle partition.

    Each key gets ``_salts`` that hash to distinct partitions. The keys are collected once, so both
    sides of the join see the same set.
    """
    spark = key_sizes.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    threshold = key_sizes.agg(
        F.sum("line_count") / min(4 * num_partitions, MAX_HOT_KEYS)
    ).scalar()
    salt_to_partition = (
        f"salt -> pmod(hash({', '.join(join_cols)}, salt), {num_partitions})"
    )
    hot_keys = (
        key_sizes.withColumn("_shares", col("line_count") / greatest(threshold, lit(1)))
        .filter("_shares > 1")
        .selectExpr(
            *join_cols,
            f"transform(sequence(0, int(_shares)), {salt_to_partition}) AS _tasks",
        )
        .toArrow()
    )
    index_by_key = {
        repr(key): i for i, key in enumerate(hot_keys.select(join_cols).to_pylist())
    }
    if not index_by_key:
        return None
    hot_keys = hot_keys.take(list(index_by_key.values()))
    salts = [
        np.unique(partitions, return_index=True)[1]
        for partitions in hot_keys["_tasks"].to_pylist()
    ]
    key_salts = hot_keys.select(join_cols).append_column(
        "_salts", pa.array(salts).cast(pa.list_(pa.int32()))
    )
    return spark.createDataFrame(key_salts)
