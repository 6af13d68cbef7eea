"""Deterministic row selection: bounded training samples and exact top-k cutoffs."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from spendlens.storage.scratch import materialize

MAX_CLASSES = 500
_NUM_BUCKETS = 4096


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


@dataclass(frozen=True)
class TrainingSample:
    """Materialized ``rows`` (``doc_id``, ``label``, ``text``) and class sizes before sampling."""

    rows: DataFrame
    class_sizes: dict


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> TrainingSample:
    """Sample up to ``max_per_class`` documents per ``label``, using a hash of their id.

    Only ids and labels are collected and broadcast, so unsampled text is never shuffled. Rows with
    a null id or label are dropped, and the remaining rows are deduplicated.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_sizes = dict(
        labels.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} different labels")

    class_size = lit(1)
    if class_sizes:
        entries = (lit(value) for entry in class_sizes.items() for value in entry)
        class_size = create_map(*entries)[col("label")]
    candidates = (
        labels.withColumn("draw", hash_uniform("doc_id"))
        .where(col("draw") * class_size < 2 * max_per_class + 100)
        .distinct()
        .toPandas()
    )
    sampled = candidates.sort_values("draw").groupby("label").head(max_per_class)
    table = pa.Table.from_pandas(sampled[labels.columns], preserve_index=False)
    sampled_ids = docs.sparkSession.createDataFrame(table, labels.schema)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    grouped = texts.join(broadcast(sampled_ids), "doc_id").groupBy("doc_id", "label")
    return TrainingSample(
        materialize(grouped.agg(F.max("text").alias("text"))), class_sizes
    )


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """Return the k-th largest value in a materialized column of finite doubles.

    The column is never sorted or collected. Each pass builds an equal-width histogram and narrows
    the range to the bucket containing the k-th value. Nulls are ignored. Returns infinity if k is
    zero, and negative infinity if there are fewer than k values.
    """
    value = col(column)
    summary = [
        count(value).alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    size, low, high = rows.agg(*summary).first()
    if not 0 < k <= size:
        return float("-inf" if k > 0 else "inf")
    while low < high:
        bucket = floor((value - low) / (high - low) * _NUM_BUCKETS).alias("bucket")
        buckets = (
            rows.where(value.between(low, high)).groupBy(bucket).agg(*summary).collect()
        )
        for _, size, low, high in sorted(buckets, reverse=True):
            if k <= size:
                break
            k -= size
    return low
