"""Predict an expense category from a line's vendor, buyer and amount size bucket.

The model is a frequency table. It stores the most frequent category for several contexts (feature
subsets), from the most specific to a global fallback; each line backs off to the most specific
context seen in training. The model grows with the number of vendors, so it stays a DataFrame and is
applied with joins.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from spendlens.schema import FIELDS
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize, materialize_for_join

log = logging.getLogger(__name__)

FEATURES = ["vendor", "buyer", "size"]
CONTEXTS = [FEATURES, ["vendor", "buyer"], ["vendor"], ["buyer"], []]

# The amount's number of digits, negative for a credit.
_SIZE_BUCKET_SQL = (
    "try_cast(signum(amount) * ceil(log10(1 + abs(amount))) AS int) AS size"
)


def _with_context_hashes(lines: DataFrame) -> DataFrame:
    """Add ``contexts``: one feature hash per context, null if any of its features is null."""
    hash_exprs = []
    for level, features in enumerate(CONTEXTS):
        not_null_sql = " AND ".join(
            ["true", *(f"{name} IS NOT NULL" for name in features)]
        )
        hash_exprs.append(
            f"if({not_null_sql}, xxhash64({', '.join([str(level), *features])}), NULL)"
        )
    return lines.selectExpr("*", _SIZE_BUCKET_SQL).selectExpr(
        "*", f"array({', '.join(hash_exprs)}) AS contexts"
    )


def fit_categories(lines: DataFrame) -> DataFrame:
    """Return each context's most frequent category, with a smoothed ``count / (total + 1)`` confidence."""
    return materialize(
        _with_context_hashes(lines.filter("category IS NOT NULL"))
        .selectExpr("explode(contexts) AS context", "category")
        .filter("context IS NOT NULL")
        .groupBy("context", "category")
        .agg(expr("count(*) AS lines"))
        .groupBy("context")
        .agg(
            expr("min(struct(-lines, category)).category AS predicted_category"),
            expr("max(lines) / (sum(lines) + 1) AS confidence"),
        )
    )


def predict_categories(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence``. Lines with identical contexts share one lookup."""
    hashed_lines = _with_context_hashes(lines).withColumn("look", xxhash64("contexts"))
    context_sets = materialize(
        hashed_lines.groupBy("look", "contexts").agg(expr("count(*) AS line_count"))
    )
    lookup_keys = context_sets.selectExpr(
        "look", "posexplode(contexts) AS (level, context)"
    ).dropna()
    key_counts = lookup_keys.groupBy("context").agg(expr("count(*) AS line_count"))
    predictions = (
        join_lookup(lookup_keys, model, ["context"], key_counts)
        .groupBy("look")
        .agg(expr("min_by(struct(predicted_category, confidence), level) AS answer"))
    )
    return join_lookup(
        hashed_lines, materialize_for_join(predictions), ["look"], context_sets, "left"
    ).select(*lines.columns, "answer.predicted_category", "answer.confidence")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled lines whose category was predicted correctly."""
    labelled = predictions.filter("category IS NOT NULL")
    return labelled.selectExpr("avg(int(category <=> predicted_category))").first()[0]


def fill_categories(
    ledger: DataFrame, held_out_year: int
) -> tuple[DataFrame, float | None]:
    """Return predictions for unlabelled lines and a held-out year, and the accuracy on that year."""
    lines = ledger.select(*FIELDS)
    needs_prediction = expr(f"category IS NULL OR year(paid_on) <=> {held_out_year}")
    model = fit_categories(lines.filter(~needs_prediction))
    predictions = materialize(predict_categories(lines.filter(needs_prediction), model))
    score = accuracy(predictions)
    log.info("Category accuracy on the lines of %d: %s", held_out_year, score)
    return predictions, score
