import random
import re

import pytest

from spendlens.llm.license_templates import LicenseTemplate, standard_templates
from spendlens.llm.licenses import scan_licenses, template_bigrams
from spendlens.llm.queries import document_licenses
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, read_rows

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def best_dice_score(
    text: str, templates: list[LicenseTemplate], threshold: float
) -> float | None:
    split_patterns = [r"\n\W*\n", r"\n", r"\n|(?<=[.!?])\s"]
    passages = {
        text,
        *(part for pattern in split_patterns for part in re.split(pattern, text)),
    }
    passage_bigram_sets = [set(template_bigrams(passage)) for passage in passages]
    template_bigram_sets = [
        set(template_bigrams(template.text)) for template in templates
    ]
    best_score = max(
        2 * len(a & b) / (len(a) + len(b))
        for a in passage_bigram_sets
        for b in template_bigram_sets
    )
    return best_score if best_score >= threshold else None


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, least):
    rng = random.Random(1)
    templates = [
        LicenseTemplate(str(size), "made up", random_text(rng, size))
        for size in (3, 6, 11, 21, 60)
    ]
    rows = []
    for doc_id in range(400):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(6)):
            idx = rng.randrange(len(words) + 1)
            words[idx : idx + rng.randrange(4)] = random_text(
                rng, rng.randrange(3)
            ).split()
        parts = [
            random_text(rng, rng.randrange(5)),
            " ".join(words),
            random_text(rng, rng.randrange(5)),
        ]
        rows.append((doc_id, rng.choice(["\n", "\n\n", ". ", " "]).join(parts)))
    result = scan_licenses(documents(spark, rows), templates, least).select(
        "doc_id", "dice"
    )
    assert_same_rows(
        result, [(n, best_dice_score(text, templates, least)) for n, text in rows]
    )


def test_detects_reworded_and_commented_licenses_without_false_positives(spark):
    longest_texts = {
        t.license: t.text
        for t in sorted(standard_templates(), key=lambda t: len(t.text))
    }
    header = "".join(f"# {line}\n" for line in longest_texts["Apache-2.0"].splitlines())
    rows = [
        (1, f"{header}\nprint(1)\n{random_text(random.Random(2), 500)}"),
        (
            2,
            "Copyright 2020 Example\n\n"
            + longest_texts["MIT"].replace("Software", "Work", 2),
        ),
        (
            3,
            "Some prose first. RELEASED UNDER THE MIT LICENCE! More prose.\nAll rights reserved",
        ),
        (4, "She said that the MIT License and all rights of way were under review."),
        (5, longest_texts["LGPL-3.0"]),
    ]
    result = scan_licenses(
        with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    ).collect()
    assert len(result) == len(rows + edge_case_rows())
    matched_rows = [row for row in result if row.licenses]
    assert {
        row.doc_id: (row.license, row.terms, len(row.licenses)) for row in matched_rows
    } == {
        1: ("Apache-2.0", "permissive", 1),
        2: ("MIT", "permissive", 1),
        3: ("MIT", "permissive", 2),
        5: ("LGPL-3.0", "copyleft", 1),
    }
    assert result[2].passage == "RELEASED UNDER THE MIT LICENCE!"


def test_ties_break_by_template_order_and_single_word_template_does_not_match(spark):
    docs = documents(spark, [(1, "free for all")])
    duplicate_templates = [
        LicenseTemplate(name, "made up", "Free for all.")
        for name in ("first", "second")
    ]
    assert scan_licenses(docs, duplicate_templates).first().licenses == ["first"]
    assert (
        scan_licenses(docs, [LicenseTemplate("one word", "made up", "free")])
        .first()
        .licenses
        == []
    )


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark, capsys):
    expected = [
        (
            row["doc_id"],
            next(
                (
                    name
                    for notice, name in LICENSE_NOTICES.items()
                    if notice in row["text"]
                ),
                None,
            ),
        )
        for row in read_rows(data_dir("sf0.01"), "documents")
    ]
    result = document_licenses(spark, data_dir("sf0.01"))
    assert_same_rows(result.select("doc_id", "license"), expected)
    scan_licenses(
        spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    ).explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
