import math
import random
from collections import Counter

import pytest

from spendlens.llm.queries import resampled_documents
from spendlens.llm.resampling import count_ngrams, fit_importance
from spendlens.llm.sampling import kth_largest, build_training_sample
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, data_dir, read_rows


def test_counts_all_ngrams_in_all_rows(spark):
    counts = count_ngrams(documents(spark, edge_case_rows()))
    assert counts.sum() == 3 * sum(
        len(split_words(text)) for _, text in edge_case_rows()
    )
    assert (
        counts == count_ngrams(documents(spark, edge_case_rows()[::-1]).coalesce(1))
    ).all()


def test_sampling_follows_importance_weights(spark):
    raw_df = documents(
        spark, [(n, "often" if n % 2 else "seldom") for n in range(40_000)]
    )
    target_df = documents(
        spark, [(n, "often" if n % 5 < 3 else "seldom") for n in range(5000)]
    )
    rows = fit_importance(target_df, raw_df).resample(raw_df, k=2000).collect()
    sampled_rows = [row for row in rows if row.kept]
    assert sorted(sampled_rows) == sorted(
        sorted(rows, key=lambda row: -row.gumbel_key)[:2000]
    )
    # A one-word text has three n-grams, each with a relative weight of 3 / 2 for "often".
    odds = math.exp(
        max(row.log_weight for row in rows) - min(row.log_weight for row in rows)
    )
    assert odds == pytest.approx(1.5**3, rel=0.02)
    assert sum(row.doc_id % 2 for row in sampled_rows) / 2000 == pytest.approx(
        odds / (1 + odds), abs=0.03
    )


def test_drops_low_quality_documents_and_keeps_clean_corpus(spark):
    rng = random.Random(1)
    target_df = documents(spark, [(n, random_text(rng, 200)) for n in range(200)])
    clean_rows = [(n, random_text(rng, rng.choice([1, 30, 3000]))) for n in range(100)]
    noisy_texts = [
        random_text(rng, 900).replace(" ", separator)
        for separator in (" | ", "$$$ ", "!! ")
    ]
    noisy_texts.append(
        " ".join(f"{word} " * 9 for word in random_text(rng, 200).split())
    )
    docs_df = with_conflicting_columns(
        documents(
            spark, clean_rows + list(enumerate(noisy_texts, 100)) + edge_case_rows()
        )
    )
    model = fit_importance(target_df, docs_df)
    results = model.resample(docs_df).collect()
    dropped_ids = {row.doc_id for row in results if not row.kept}
    assert dropped_ids >= {100, 101, 102, 103, 9000, 9001, 9002}
    assert (
        not dropped_ids & {*range(100), 9500, None} and len(results) == docs_df.count()
    )
    expected = [
        tuple(row) for row in docs_df.collect() if row.doc_id not in dropped_ids
    ]
    assert_same_rows(model.select(docs_df.repartition(3)), expected)
    assert model.select(docs_df, k=0).count() == 0

    clean_df = documents(spark, clean_rows)
    for examples_df in (target_df, target_df.limit(0)):
        assert fit_importance(examples_df, clean_df).select(clean_df).count() == len(
            clean_rows
        )


def test_resampled_documents_agree_with_quality_labels(spark):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir("sf0.01"), "labels")
    }
    rows = resampled_documents(spark, data_dir("sf0.01")).collect()
    outcomes = Counter((labels_by_id.get(row.doc_id), row.kept) for row in rows)
    assert outcomes[1, False] == 0 and outcomes[0, False] > 9 * outcomes[0, True]
    assert outcomes[None, True] > 5 * outcomes[None, False] > 0


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    rng = random.Random(3)
    values = sorted(
        [rng.random() for _ in range(600)] + [0.5] * 300 + [-1e15, 1e12], reverse=True
    )
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "key double"
    ).coalesce(2)
    actual = [kth_largest(df, "key", k) for k in (0, 1, 77, 450, 902, 903)]
    assert actual == [math.inf, 1e12, values[76], 0.5, -1e15, -math.inf]


def test_training_sample_is_capped_per_class(spark):
    docs_df = documents(spark, [(n % 900, "text") for n in range(1000)])
    labels_df = docs_df.selectExpr(
        "doc_id", "if(doc_id < 800, 'common', if(doc_id < 805, 'rare', NULL))"
    )
    sample = build_training_sample(docs_df, labels_df.toDF("doc_id", "label"), 20)
    assert_same_rows(
        sample.rows.groupBy("label").count(), [("common", 20), ("rare", 5)]
    )
    assert sample.class_sizes == {"common": 900, "rare": 5}
