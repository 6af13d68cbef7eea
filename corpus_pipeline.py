"""Filter, deduplicate and pack raw documents into a training sequence plan.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Filter stages preserve the input schema and train on the labelled documents in ``sf_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm import queries
from spendlens.llm.minhash import drop_near_duplicates
from spendlens.storage.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.7 or higher. Empty documents are kept."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling. Documents with no words are dropped."""
    return queries.train_quality_model(spark, sf_dir, docs).select(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using a similarity threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, 0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is materialized as Parquet in the shared scratch directory, so executor
    loss never recomputes an earlier stage. Only the final output is retained there.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with scratch_scope(spark) as retain:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(last_stage(spark, docs, sf_dir))
