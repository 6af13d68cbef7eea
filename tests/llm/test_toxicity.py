import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from spendlens.llm.queries import is_held_out, train_toxicity_model, toxicity_scores
from spendlens.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, read_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up words that stand in for insults.
INSULTS = ["grubnik", "snorflax", "dwerbish", "klomper"]


def random_toxic_text(rng: random.Random, n_insults: int) -> str:
    return " ".join(
        f"{random_text(rng, 40)} {rng.choice(INSULTS)}," for _ in range(n_insults)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    duplicate_text = f"{random_toxic_text(rng, 5)} harmless bystander"
    texts = [random_toxic_text(rng, 5) for _ in range(60)] + [
        f"{duplicate_text} {n}" for n in range(30)
    ]
    rows = (
        list(enumerate(texts + [random_text(rng, 200) for _ in range(300)]))
        + edge_case_rows()
    )
    labels = [(doc_id, int(doc_id in range(90))) for doc_id, _ in rows] + [
        (1, None),
        (10**6, 1),
    ]
    labels_df = with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows)), labels_df, max_per_class=250
    )


def test_toxic_terms_are_learned_from_distinct_documents_not_near_duplicates(model):
    assert all(word.encode() in model.dictionaries.toxic for word in INSULTS)
    assert not any(word.encode() in model.dictionaries.ordinary for word in INSULTS)
    assert b"bystander" not in model.dictionaries.toxic


def test_scores_unseen_texts_without_truncation(spark, model):
    rng = random.Random(2)
    toxic_texts = [
        random_toxic_text(rng, 3),
        random_toxic_text(rng, 40).upper(),
        random_text(rng, 5000) + " " + random_toxic_text(rng, 20),
    ]
    rows = (
        list(enumerate(toxic_texts + [random_text(rng, 50 * n) for n in range(40)]))
        + edge_case_rows()
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores = model.score(docs_df).collect()
    assert [row.predicted for row in scores] == [1] * 3 + [0] * (len(rows) - 3)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    assert model.drop_toxic(docs_df).collect() == docs_df.collect()[3:]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)], [(1, 0), (2, 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, "other text"), (3, None)])
    scores = (
        fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert len({row.score for row in scores}) == 1 and not any(
        row.predicted for row in scores
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dir('sf0.01')}/documents.parquet"
    )
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, data_dir("sf0.01")
    )


def test_held_out_recall_and_precision_on_sample_documents(spark):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir("sf0.1"), "labels")
    }
    scores = toxicity_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    outcomes = [
        (labels_by_id.get(row.doc_id), row.predicted) for row in scores if row.held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
