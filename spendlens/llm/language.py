"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. A word's probability is the sum over all
its segmentations (Kudo, 2018), computed with the forward algorithm, so no single segmentation
favours the language that the vocabulary was built on. The probabilities are learned by expectation
maximisation (EM) over word counts, one Spark job per step. The vocabulary itself is never changed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import (
    WordBatch,
    to_utf8_bytes,
    sizes_to_offsets,
    segment_sums,
    iter_text_slices,
    split_words,
    text_udf,
)
from spendlens.llm.sampling import build_training_sample
from spendlens.storage.scratch import materialize, scratch_scope, ensure_parallelism

UNDETERMINED = "und"

# Longer runs without whitespace are scored as several words rather than truncated.
MAX_WORD_LETTERS = 64

# Total pseudo-count for smoothing each language, distributed by pooled piece frequency.
_PRIOR_PIECES = 200
_SLICE_BYTES = 4 * 1024**2
_LATTICE_WORDS = 20_000


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of pieces. Transition i, keyed by ``state * 256 + byte``, leads to state i + 1."""

    moves: pd.Index
    piece_of_state: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> "PieceTrie":
        """Build a trie, assigning piece ids in input order."""
        transitions, terminal_states = {}, []
        for piece in pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminal_states.append(state)
        piece_of_state = np.full(len(transitions) + 1, -1)
        piece_of_state[terminal_states] = np.arange(len(pieces))
        return cls(pd.Index(list(transitions)), piece_of_state)


class Lattice:
    """A segmentation lattice of all piece matches in a batch of words, grouped by end byte.

    Words are ranked by descending length, so those long enough to reach a given byte always come
    first. The node after byte t of the word with rank r is ``layers[t] + r``.
    """

    def __init__(self, words: np.ndarray, trie: PieceTrie):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = sizes_to_offsets(lengths)[self.order]
        layer_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self.layers = sizes_to_offsets(layer_sizes)
        self.last_nodes = np.empty(len(words), np.int64)
        self.last_nodes[self.order] = self.layers[lengths[self.order]] + np.arange(
            len(words)
        )
        self.steps = []

        rank = source = state = np.zeros(0, np.int64)
        for pos, count in enumerate(layer_sizes[1:]):
            has_next_byte = rank < count
            new_ranks = np.arange(count)
            rank = np.concatenate([rank[has_next_byte], new_ranks])
            source = np.concatenate(
                [source[has_next_byte], self.layers[pos] + new_ranks]
            )
            state = np.concatenate([state[has_next_byte], np.zeros_like(new_ranks)])
            state = (
                trie.moves.get_indexer(state * 256 + data[starts[:count] + pos][rank])
                + 1
            )
            active = np.flatnonzero(state)
            rank = rank[active]
            source = source[active]
            state = state[active]
            piece = trie.piece_of_state[state]
            matches = np.flatnonzero(piece >= 0)
            self.steps.append((rank[matches], source[matches], piece[matches]))

    def log_probabilities(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        return self._forward(log_probs)[self.last_nodes]

    def expected_pieces(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        forward = self._forward(log_probs)
        node_counts = np.zeros(len(forward))
        expected = np.zeros(len(log_probs))
        node_counts[self.last_nodes] = word_counts
        for layer, (rank, source, piece) in reversed(
            list(zip(self.layers[1:], self.steps))
        ):
            target = layer + rank
            edge_counts = node_counts[target] * np.exp(
                forward[source] + log_probs[piece] - forward[target]
            )
            np.add.at(node_counts, source, edge_counts)
            np.add.at(expected, piece, edge_counts)
        return expected

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each node's forward log probability, rescaling sums by the preceding node."""
        forward = np.zeros(self.layers[-1])
        for pos, (rank, source, piece) in enumerate(self.steps):
            prev_start, start, end = self.layers[pos : pos + 3]
            log_scale = forward[prev_start : prev_start + end - start]
            path_probs = np.exp(forward[source] + log_probs[piece] - log_scale[rank])
            forward[start:end] = log_scale + np.log(np.bincount(rank, path_probs))
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (from document counts) and piece log probabilities."""

    pieces: list[bytes]
    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from ``text`` alone.

        Returns ``doc_id``, ``lang_pred`` and its posterior probability as ``score``. Text that is
        null or has no letters gets ``und`` with score 0, as does all text if the model has no
        languages. Ties are broken by language name. Duplicate rows and rows with a null id are
        scored normally. Other columns are ignored.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(vars(self))

        def make_classifier():
            model = LanguageModel(**model_bc.value)
            trie = PieceTrie.of(model.pieces)
            return lambda texts: model._classify(letter_words(texts), trie)

        prediction = text_udf(
            make_classifier, "lang_pred string, score double", _SLICE_BYTES
        )("text")
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def _classify(self, words: WordBatch, trie: PieceTrie) -> pa.Array:
        best_idx = np.full(len(words.counts), len(self.languages))
        score = np.zeros(len(words.counts))
        if self.languages and len(words.codes):
            lattices = [lattice for _, lattice in _build_lattices(words.distinct, trie)]
            log_joint = np.empty((len(self.languages), len(score)))
            for lang_idx, log_probs in enumerate(self.log_pieces):
                word_log_probs = np.concatenate(
                    [lattice.log_probabilities(log_probs) for lattice in lattices]
                )
                log_joint[lang_idx] = self.log_priors[lang_idx] + segment_sums(
                    word_log_probs[words.codes], words.offsets
                )
            best_idx = np.where(words.counts, log_joint.argmax(axis=0), best_idx)
            score = np.where(
                words.counts,
                1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
                0.0,
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )


def read_pieces(model_path: str) -> list[bytes]:
    """Load a SentencePiece vocabulary, adding all single bytes so any word can be segmented."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {bytes([byte]) for byte in range(256)}
    for piece_id in range(model.get_piece_size()):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            pieces.add(model.id_to_piece(piece_id).replace("▁", " ").encode())
    return sorted(pieces)


def fit_languages(
    docs: DataFrame, pieces: list[bytes], max_per_language: int = 1000, steps: int = 3
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most ``max_per_language`` documents per language.

    Rows with a null id, text or language are ignored. ``pieces`` must include every single byte.
    """
    spark = docs.sparkSession
    labels = docs.where("text IS NOT NULL").selectExpr("doc_id", "lang AS label")
    with scratch_scope(spark):
        sample = build_training_sample(docs, labels, max_per_language)
        languages = sorted(sample.class_sizes)
        word_counts = materialize(
            ensure_parallelism(sample.rows)
            .mapInArrow(_count_words, "label string, word string, count bigint")
            .groupBy("label", "word")
            .agg(F.sum("count").alias("count"))
        )
        log_probs = np.full(
            (len(languages), len(pieces)), -np.log(len(pieces)), np.float32
        )
        for _ in range(steps if languages else 0):
            params_bc = spark.sparkContext.broadcast((pieces, languages, log_probs))
            log_probs = _smoothed_log_probs(
                _expected_piece_counts(ensure_parallelism(word_counts), params_bc)
            )
            params_bc.unpersist()
    doc_counts = np.array(
        [sample.class_sizes[language] for language in languages], float
    )
    return LanguageModel(
        pieces, languages, np.log(doc_counts / max(doc_counts.sum(), 1)), log_probs
    )


def letter_words(texts: pa.Array) -> WordBatch:
    """Extract lowercased runs of letters from each text, cleaning each distinct token only once."""
    tokens = split_words(texts)
    pattern = rf"\PL*(\pL[\pL\pM]{{0,{MAX_WORD_LETTERS - 1}}})?"
    lower = pc.utf8_lower(tokens.distinct)
    is_clean = pc.and_(
        pc.utf8_is_alpha(lower), pc.less(pc.binary_length(lower), MAX_WORD_LETTERS)
    )
    cleaned = pc.replace_substring_regex(
        pc.if_else(is_clean, None, lower), pattern, r"\1 "
    )
    words = split_words(pc.coalesce(cleaned, lower))
    sizes = words.counts[tokens.codes]
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(words.offsets[tokens.codes] - offsets[:-1], sizes) + np.arange(
        offsets[-1]
    )
    return WordBatch(words.distinct, words.codes[indices], offsets[tokens.offsets])


def _build_lattices(
    words: pa.Array, trie: PieceTrie
) -> Iterator[tuple[slice, Lattice]]:
    """Yield lattices in batches, prefixing each word with a space to match word-initial pieces."""
    prefixed = to_utf8_bytes(pc.binary_join_element_wise(" ", words, ""))
    for start in range(0, len(prefixed), _LATTICE_WORDS):
        word_slice = slice(start, start + _LATTICE_WORDS)
        yield word_slice, Lattice(prefixed[word_slice], trie)


def _split_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for label in batch["label"].unique():
            yield label.as_py(), batch.filter(pc.equal(batch["label"], label))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, rows in _split_by_label(batches):
        for words in map(letter_words, iter_text_slices(rows["text"])):
            codes, counts = np.unique(words.codes, return_counts=True)
            columns = [
                pa.repeat(label, len(codes)),
                words.distinct.take(codes),
                pa.array(counts),
            ]
            yield pa.record_batch(columns, ["label", "word", "count"])


def _expected_piece_counts(word_counts: DataFrame, params_bc: Broadcast) -> np.ndarray:
    """Run the E-step of EM. At most one row per language and piece is collected to the driver."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces, languages, log_probs = params_bc.value
        trie = PieceTrie.of(pieces)
        expected = np.zeros(log_probs.shape)
        for label, rows in _split_by_label(batches):
            lang_idx = languages.index(label)
            counts = rows["count"].to_numpy()
            for word_slice, lattice in _build_lattices(rows["word"], trie):
                expected[lang_idx] += lattice.expected_pieces(
                    log_probs[lang_idx], counts[word_slice]
                )
        flat_indices = np.flatnonzero(expected)
        yield pa.record_batch(
            {"cell": flat_indices, "expected": expected.ravel()[flat_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell bigint, expected double"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    expected = np.zeros(params_bc.value[2].shape)
    np.put(expected, totals["cell"].to_numpy(), totals["expected"].to_numpy())
    return expected


def _smoothed_log_probs(expected_counts: np.ndarray) -> np.ndarray:
    pooled = expected_counts.sum(axis=0) + 0.01
    counts = expected_counts + _PRIOR_PIECES * pooled / pooled.sum()
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
