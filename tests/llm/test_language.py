import math
import random

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm.language import (
    Lattice,
    PieceTrie,
    fit_languages,
    letter_words,
    read_pieces,
)
from spendlens.llm.queries import PIECES_FILE, document_languages
from spendlens.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, read_rows, collect_tuples

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbab"]


def segmentations(word: bytes) -> list[list[int]]:
    prefix_matches = [
        (n, word[len(piece) :])
        for n, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return (
        [[n, *rest] for n, suffix in prefix_matches for rest in segmentations(suffix)]
        if word
        else [[]]
    )


def test_lattice_sums_over_all_segmentations():
    rng = random.Random(1)
    words = [bytes(rng.choices(b"ab", k=rng.randrange(11))) for _ in range(60)]
    piece_probs = np.array([0.3, 0.1, 0.2, 0.15, 0.05, 0.2])
    counts = np.arange(60)
    word_probs = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = [(path, math.prod(piece_probs[path])) for path in segmentations(word)]
        word_probs.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(expected_counts, path, count * prob / word_probs[-1])
    lattice = Lattice(np.array(words, object), PieceTrie.of(PIECES))
    assert lattice.log_probabilities(np.log(piece_probs)) == pytest.approx(
        np.log(word_probs)
    )
    assert lattice.expected_pieces(np.log(piece_probs), counts) == pytest.approx(
        expected_counts
    )


def test_word_splitting_preserves_all_letters():
    words = letter_words(pa.array(["L'Eau, 12 x2y", "", "!!", "É" * 70]))
    assert words.distinct.take(words.codes).to_pylist() == [
        "l",
        "eau",
        "x",
        "y",
        "é" * 64,
        "é" * 6,
    ]
    assert words.counts.tolist() == [4, 0, 0, 2]


def test_predict_uses_full_text_and_handles_edge_cases(spark):
    rng = random.Random(2)
    syllables = {
        "aa": "ta re mi no lu",
        "bb": "ta re sch ung ö",
        "cc": "да не по ка",
        None: "zz",
    }
    train_rows = [
        (n, random_text(rng, 80, syllables[lang]), lang)
        for n, lang in enumerate([*syllables] * 20)
    ]
    train_rows += [(*row, "aa") for row in edge_case_rows()[:4]]
    pieces = read_pieces(vocabulary_path(PIECES_FILE))
    model = fit_languages(
        with_conflicting_columns(documents(spark, train_rows)),
        pieces,
        max_per_language=10,
    )
    assert model.languages == ["aa", "bb", "cc"]

    rows = [
        (n, random_text(rng, 8, syllables[lang]), "wrong")
        for n, lang in enumerate(model.languages)
    ]
    rows += [
        (
            3,
            random_text(rng, 3000, syllables["aa"])
            + " "
            + random_text(rng, 30_000, syllables["cc"]),
        )
    ]
    result = model.predict(
        with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    ).collect()
    assert [row.lang_pred for row in result[:4]] == ["aa", "bb", "cc", "cc"]
    for (_, text, *_), row in zip(rows + edge_case_rows(), result, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.lang_pred != "und") == has_letter == (1 / 3 <= row.score <= 1)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    pieces = [bytes([byte]) for byte in range(256)]
    docs = documents(spark, [(1, "text")])
    duplicate_docs = documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    assert collect_tuples(
        fit_languages(duplicate_docs, pieces, steps=1).predict(docs)
    ) == [(1, "yy", 0.5)]
    assert collect_tuples(fit_languages(docs, pieces).predict(docs)) == [
        (1, "und", 0.0)
    ]


def test_held_out_accuracy_on_sample_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir("sf0.01"), "documents")
    }
    held_out = (
        document_languages(spark, data_dir("sf0.01")).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
