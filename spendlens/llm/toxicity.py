"""Compression-based toxicity classifier: flag windows that compress better with a toxic dictionary.

Toxic documents consist mostly of non-toxic text, so independently trained dictionaries differ
mainly in which non-toxic phrases they happen to contain, and that noise dominates the signal. They
are therefore trained contrastively. The ordinary dictionary contains hard negatives: the non-toxic
words most similar to the toxic terms (the words and stems that distinguish toxic documents). The
toxic dictionary contains both. Zstandard then saves bytes only where a window has a longer match
with a toxic term than with any non-toxic word.

The savings threshold and the mapping from suspect window counts to probabilities are calibrated on
out-of-fold results for the labelled documents.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_replace,
    struct,
    when,
    zip_with,
)

from spendlens.llm.batches import to_utf8_bytes, text_udf
from spendlens.llm.minhash import shingle_sets
from spendlens.llm.sampling import build_training_sample
from spendlens.storage.scratch import materialize, scratch_scope, ensure_parallelism

TOXICITY_THRESHOLD = 0.7

# Below 64 literals Zstandard builds no Huffman table, so only matches affect the compressed size.
WINDOW_BYTES = 58
MIN_MATCH_BYTES = 6

_MAX_SAVING = 4
_NUM_FOLDS = 4
_STEM_LETTERS = (5, 7)
_SKETCH_SHINGLES = 8
_FILLER = b"\x01"

# Minimum odds ratio and log-likelihood ratio (in nats) for a term to count as toxic.
_MIN_ODDS_RATIO = 20
_MIN_LOG_LIKELIHOOD_RATIO = 6

# Zstandard never starts a match in the last bytes of its input and won't compress very short input.
_PADDING = b"  " + bytes(24)

# Filler between a dictionary's words and the window, so that all offsets cost about the same bits.
_SETBACK_BYTES = 2**17


@dataclass(frozen=True)
class Dictionaries:
    """A pair of equal-length raw-content Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, text: Column | str) -> Column:
        """Return an array column whose entry n counts distinct windows that save at least n bytes.

        Entry 0 counts all distinct windows. Windows cover the full text and end at word boundaries.
        """
        return text_udf(self._start_counting, "array<int>")(_normalize_text(text))

    def _start_counting(self) -> Callable[[pa.Array], pa.Array]:
        ordinary = _compressor(self.ordinary)
        toxic = _compressor(self.toxic)
        whole_words_pattern = rb" \S.{0,%d}(?<! )(?= )" % (WINDOW_BYTES - 1)
        find_windows = re.compile(
            whole_words_pattern + rb"|\S{1,%d}" % WINDOW_BYTES
        ).findall

        def count(text: bytes) -> list[int]:
            # Pad each word separately so a match on its neighbour cannot consume its delimiters.
            padded = b" " + b"  ".join(text.split()) + b" "
            windows = [window + _PADDING for window in set(find_windows(padded))]
            savings = [
                n for w in windows if (n := len(ordinary(w)) - len(toxic(w))) > 0
            ]
            return [
                len(windows),
                *(sum(n > i for n in savings) for i in range(_MAX_SAVING)),
            ]

        return lambda texts: pa.array(
            list(map(count, to_utf8_bytes(texts))), pa.list_(pa.int32())
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the savings threshold for suspect windows, and logistic coefficients."""

    dictionaries: Dictionaries
    min_saving: int
    intercept: float
    slope: float

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted``, ``n_windows`` and ``n_suspect`` per row.

        The score is the estimated probability that the document is toxic, based only on ``text``.
        Text that is null or has no letters gets the lowest score. Duplicate rows and rows with a
        null id are scored normally. Other columns are ignored.
        """
        predicted = (col("score") >= threshold).cast("int").alias("predicted")
        scored = self._with_score(docs.select("doc_id", "text"))
        return scored.select("row.doc_id", "score", predicted, "n_windows", "n_suspect")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return rows scoring below ``threshold``, with all their columns. Requires no shuffle."""
        return self._with_score(docs).filter(col("score") < threshold).select("row.*")

    def _with_score(self, docs: DataFrame) -> DataFrame:
        savings = self.dictionaries.savings("text").alias("savings")
        counts = docs.select(struct("*").alias("row"), savings).selectExpr(
            "row", "savings[0] AS n_windows", f"savings[{self.min_saving}] AS n_suspect"
        )
        logit = self.intercept + self.slope * _normalize_suspect_count(
            col("n_suspect"), col("n_windows")
        )
        return counts.withColumn("score", 1 / (1 + exp(-logit)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 5000, max_words: int = 8000
) -> ToxicityModel:
    """Fit the model on documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_per_class`` documents are used per class. The dictionaries hold at most
    ``max_words`` toxic terms and as many hard negatives. Words under four bytes are too short to
    match. If either class has no examples, every document gets the same score below 0.5.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    with scratch_scope(docs.sparkSession):
        sample = build_training_sample(docs, valid_labels, max_per_class)
        examples = ensure_parallelism(
            materialize(_deduplicate_and_assign_folds(sample.rows))
        )
        if examples.select("label").distinct().count() < 2:
            return ToxicityModel(
                _build_dictionaries([], []), 1, intercept=-4.0, slope=0.0
            )
        *fold_dicts, final_dicts = _train_dictionaries(examples, max_words)
        fold_results = [
            examples.filter(col("fold") == fold).select(
                "label", dicts.savings("text").alias("n")
            )
            for fold, dicts in enumerate(fold_dicts)
        ]
        results = pa.concat_tables(df.toArrow() for df in fold_results)
    prior = sample.class_sizes[1] / sum(sample.class_sizes.values())
    savings = np.array(results["n"].to_pylist())
    return ToxicityModel(
        final_dicts, *_calibrate(results["label"].to_numpy(), savings, prior)
    )


def _normalize_text(text: Column | str) -> Column:
    return regexp_replace(lower(text), r"[^\p{L}\p{M} ]+ ?", " ")


def _normalize_suspect_count(n_suspect, n_windows):
    """Scale the suspect window count by the spread expected by chance for a text of that length."""
    return n_suspect / (n_windows + 10) ** 0.5


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=MIN_MATCH_BYTES,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=8,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _deduplicate_and_assign_folds(sample: DataFrame) -> DataFrame:
    """Assign folds after dropping near-duplicates, whose words would all become toxic terms.

    A document is kept if, for most of its smallest shingle hashes, it has the lowest ``doc_id``
    among the documents with that hash and label.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, 3)
        doc_hashes = np.split(shingles.view(np.int64), offsets[1:-1])
        return pa.array(
            [hashes[:_SKETCH_SHINGLES] for hashes in doc_hashes], pa.list_(pa.int64())
        )

    is_first = col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("label", "shingle")
    )
    canonical_ids = (
        sample.withColumn(
            "sketch", text_udf(lambda: compute_sketches, "array<bigint>")("text")
        )
        .selectExpr("doc_id", "label", "explode(sketch) AS shingle")
        .withColumn("is_first", is_first)
        .groupBy("doc_id", "label")
        .agg(expr("avg(int(is_first)) AS novelty"))
        .filter("novelty > 0.5")
    )
    deduplicated = sample.join(
        broadcast(canonical_ids), ["doc_id", "label"], "left_semi"
    )
    return deduplicated.withColumn("fold", pmod(F.hash("doc_id"), lit(_NUM_FOLDS)))


def _train_dictionaries(examples: DataFrame, max_words: int) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds.

    A term is a space-delimited word or a space-prefixed stem. Its ``toxic`` and ``ordinary`` arrays
    hold its document frequencies, with one entry per dictionary pair.
    """
    splits = range(_NUM_FOLDS + 1)
    stems = "".join(
        f", transform(words, w -> left(w, {1 + length}))" for length in _STEM_LETTERS
    )
    length_filter = f"octet_length(w) BETWEEN {MIN_MATCH_BYTES - 2} AND {WINDOW_BYTES}"
    words = f"filter(array_distinct(split(text, ' ')), w -> {length_filter})"

    def count_documents(label: int) -> Column:
        return array(
            *(expr(f"count_if(label = {label} AND fold != {i})") for i in splits)
        )

    terms = materialize(
        examples.withColumn("text", _normalize_text("text"))
        .selectExpr(
            "label", "fold", f"transform({words}, w -> ' ' || w || ' ') AS words"
        )
        .selectExpr(
            "label", "fold", f"explode(array_distinct(concat(words{stems}))) AS term"
        )
        .groupBy("term")
        .agg(count_documents(1).alias("toxic"), count_documents(0).alias("ordinary"))
    )
    toxic_terms = _find_toxic_terms(terms, max_words)
    hard_negatives = _find_hard_negatives(
        terms, [row.term for row in toxic_terms], max_words
    )
    return [
        _build_dictionaries(
            [
                row.term
                for row in toxic_terms
                if row.evidence[split] >= _MIN_LOG_LIKELIHOOD_RATIO
            ],
            [row.term for row in hard_negatives if row.ordinary[split]],
        )
        for split in splits
    ]


def _find_toxic_terms(terms: DataFrame, limit: int) -> list:
    """Return the terms most associated with toxic text, ranked by binomial log-likelihood ratio."""
    toxic, ordinary = terms.selectExpr(
        f"sum(toxic[{_NUM_FOLDS}])", f"sum(ordinary[{_NUM_FOLDS}])"
    ).first()
    prior = ((toxic or 0) + 1) / ((toxic or 0) + (ordinary or 0) + 2)

    def compute_llr(toxic: Column, ordinary: Column) -> Column:
        total = toxic + ordinary
        is_toxic = (toxic > 2) & (
            toxic / prior >= _MIN_ODDS_RATIO * ordinary / (1 - prior)
        )
        ordinary_ll = ordinary * log(greatest(ordinary, lit(1)) / (total * (1 - prior)))
        return when(
            is_toxic, toxic * log(toxic / (total * prior)) + ordinary_ll
        ).otherwise(0.0)

    return (
        terms.select(
            "term", zip_with("toxic", "ordinary", compute_llr).alias("evidence")
        )
        .filter(array_max("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(array_max("evidence").desc(), "term")
        .take(limit)
    )


def _find_hard_negatives(terms: DataFrame, toxic_terms: list[str], limit: int) -> list:
    """Return the most frequent non-toxic words with a matchable byte n-gram from a toxic term."""
    ngrams = {
        term[start : start + MIN_MATCH_BYTES]
        for term in map(str.encode, toxic_terms)
        for start in range(len(term) - MIN_MATCH_BYTES + 1)
    }
    ngram_df = terms.sparkSession.createDataFrame(
        pa.table({"run": pa.array(ngrams, pa.binary())})
    )
    starts = f"sequence(1, octet_length(term) - {MIN_MATCH_BYTES - 1})"
    return (
        terms.filter(f"endswith(term, ' ') AND ordinary[{_NUM_FOLDS}] > 0")
        .selectExpr("term", "ordinary", f"explode({starts}) AS start")
        .withColumn("run", expr(f"substr(binary(term), start, {MIN_MATCH_BYTES})"))
        .join(broadcast(ngram_df), "run", "left_semi")
        .select("term", "ordinary")
        .distinct()
        .orderBy(col("ordinary")[_NUM_FOLDS].desc(), "term")
        .take(limit)
    )


def _build_dictionaries(toxic_terms: list[str], negatives: list[str]) -> Dictionaries:
    """Build both dictionaries with hard negatives at identical offsets, so matches cost the same.

    The highest-ranked terms go last because Zstandard only tries the most recent match candidates.
    """
    toxic_set = set(toxic_terms)
    shared = _FILLER.join(
        word.encode() for word in reversed(negatives) if word not in toxic_set
    )
    toxic_bytes = _FILLER.join(term.encode() for term in reversed(toxic_terms))
    prefix = _FILLER * 16 + shared + _FILLER
    suffix = _FILLER * _SETBACK_BYTES
    return Dictionaries(
        prefix + _FILLER * len(toxic_bytes) + suffix, prefix + toxic_bytes + suffix
    )


def _calibrate(
    labels: np.ndarray, savings: np.ndarray, prior: float
) -> tuple[int, float, float]:
    """Return the savings threshold, intercept and slope minimising log loss at the corpus prior."""
    weights = np.where(labels, prior / labels.mean(), (1 - prior) / (1 - labels.mean()))
    fits = {
        threshold: _fit_logistic(
            _normalize_suspect_count(savings[:, threshold], savings[:, 0]),
            labels,
            weights,
        )
        for threshold in range(1, _MAX_SAVING + 1)
    }
    best_threshold = min(fits, key=lambda threshold: round(fits[threshold][0], 6))
    return best_threshold, *fits[best_threshold][1:]


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression by Newton's method and return its loss, intercept and slope.

    A small ridge penalty keeps the coefficients finite on perfectly separable data.
    """
    design = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([1e-3, 1e-2])
    coef = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -design @ coef))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (weights * (y - probs)) - ridge @ coef
        )
        coef += step / max(np.abs(step).max() / 4, 1)
    logits = design @ coef
    return float(weights @ (np.logaddexp(0, logits) - y * logits)), *map(
        float, coef.round(6)
    )
