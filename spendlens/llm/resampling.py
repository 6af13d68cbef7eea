"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed n-gram counts: one on high-quality target documents and
one on the full raw corpus. A document's importance weight is its likelihood ratio under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights. The text is only scanned, never shuffled or sorted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, struct

from spendlens.llm.batches import (
    WordBatch,
    hash_texts,
    mix64,
    segment_sums,
    iter_text_slices,
    split_words,
    text_udf,
)
from spendlens.llm.sampling import kth_largest, build_training_sample, hash_uniform
from spendlens.storage.scratch import materialize, scratch_scope

NUM_BUCKETS = 2**16

# Log weights of longer documents are normalised to this many n-grams to avoid length bias.
EXCERPT_NGRAMS = 96

# The default k drops as many documents as have a loss above this many nats per n-gram.
MAX_LOSS = 0.5

# Additive smoothing: an n-gram's absence from the target matters little below this expected count.
_PRIOR_COUNT = 10

# Log ratios are fixed-point integers, so a document's sum does not depend on how rows are batched.
_UNITS_PER_NAT = 1_000_000


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target probability to raw probability, one per hash bucket."""

    log_ratios: np.ndarray

    def resample(
        self, docs: DataFrame, k: int | None = None, seed: int = 0
    ) -> DataFrame:
        """Return ``doc_id``, ``n_ngrams``, ``log_weight``, ``gumbel_key`` and ``kept`` per row.

        ``k`` rows are kept. It defaults to the number of rows that the target model does not
        clearly disfavour, so a clean corpus is fully retained and a noisy one shrinks by roughly
        its low-quality fraction.

        Null or blank text has a null weight and is never sampled. The noise is derived from the id,
        the weight and ``seed``, so duplicate rows are sampled together, even if that exceeds ``k``.
        A null id is treated like any other id. Other columns are ignored.
        """
        scored = materialize(self._with_keys(docs, seed).drop("row"))
        if k is None:
            k = scored.filter(col("log_weight") >= -MAX_LOSS * EXCERPT_NGRAMS).count()
        is_sampled = col("gumbel_key") >= kth_largest(scored, "gumbel_key", k)
        return scored.withColumn("kept", coalesce(is_sampled, lit(False)))

    def select(self, docs: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
        """Return the rows that ``resample`` keeps, with all their columns.

        Weights are recomputed, which is cheaper than joining the selection flags back to the text.
        """
        with scratch_scope(docs.sparkSession):
            cutoff = (
                self.resample(docs, k, seed)
                .filter("kept")
                .agg(F.min("gumbel_key"))
                .first()[0]
            )
        return (
            self._with_keys(docs, seed)
            .filter(col("gumbel_key") >= cutoff)
            .select("row.*")
        )

    def _with_keys(self, docs: DataFrame, seed: int) -> DataFrame:
        compute_weights = partial(_compute_importance_weights, self.log_ratios)
        total = text_udf(lambda: compute_weights, "n_ngrams bigint, units bigint")(
            "text"
        )
        weight_sql = f"total.units / {_UNITS_PER_NAT} * least(1, {EXCERPT_NGRAMS} / total.n_ngrams)"
        weighted = docs.select(
            struct("*").alias("row"), total.alias("total")
        ).selectExpr(
            "row",
            "row.doc_id",
            "total.n_ngrams",
            f"if(total.n_ngrams > 0, {weight_sql}, NULL) AS log_weight",
        )
        gumbel_noise = -log(-log(hash_uniform(lit(seed), "doc_id", "log_weight")))
        return weighted.withColumn("gumbel_key", col("log_weight") + gumbel_noise)


def fit_importance(target_df: DataFrame, raw_df: DataFrame) -> ImportanceModel:
    """Fit the model on both tables' ``text`` n-grams. An empty target gives uniform weights."""
    target_counts = count_ngrams(target_df)
    raw_counts = count_ngrams(raw_df)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(
        (target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT)
    )
    return ImportanceModel(np.rint(log_ratios * _UNITS_PER_NAT).astype(np.int32))


def good_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> DataFrame:
    """Sample a target set of up to ``max_documents`` documents with ``quality`` 1 in ``labels``."""
    positive_labels = labels.filter("quality = 1").selectExpr("doc_id", "1 AS label")
    return build_training_sample(docs, positive_labels, max_documents).rows


def ngram_buckets(words: WordBatch) -> np.ndarray:
    """Return three hash buckets per word: unigram, two-character suffix and bigram ending in it.

    Case and punctuation are preserved because they distinguish prose from menus and spam. Bigrams
    of a word's first consecutive repeat share one bucket, and further repeats share another.
    """
    unigrams = hash_texts(words.distinct)[words.codes]
    suffixes = pc.utf8_slice_codeunits(words.distinct, -2).dictionary_encode()
    suffix_hashes = mix64(hash_texts(suffixes.dictionary))[suffixes.indices.to_numpy()]
    previous = np.roll(unigrams, 1)
    previous[words.firsts] = 0
    is_repeat = unigrams == previous
    bigrams = np.where(is_repeat, np.roll(is_repeat, 1), mix64(previous + 1) + unigrams)
    return (
        np.stack([unigrams, suffix_hashes[words.codes], bigrams]) % NUM_BUCKETS
    ).view(np.int64)


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per bucket across all texts. Each task pre-aggregates to one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for texts in (
            part for batch in batches for part in iter_text_slices(batch["text"])
        ):
            counts += np.bincount(
                ngram_buckets(split_words(texts)).ravel(), minlength=NUM_BUCKETS
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), NUM_BUCKETS
    )


def _compute_importance_weights(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    buckets = ngram_buckets(words)
    log_ratio_sums = segment_sums(
        log_ratios[buckets].sum(axis=0, dtype=np.int64), words.offsets
    )
    columns = [pa.array(words.counts * len(buckets)), pa.array(log_ratio_sums)]
    return pa.StructArray.from_arrays(columns, ["n_ngrams", "units"])
