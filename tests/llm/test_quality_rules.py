import random
from collections import Counter

import duckdb
import pyarrow as pa

from spendlens.llm.quality_rules import (
    BASE_COUNTS_SQL,
    compute_text_stats,
    apply_quality_rules,
)
from spendlens.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, data_dir

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_counts(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


def test_base_counts_match_python_reference(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("ab#  \n\r", k=n))) for n in range(150)
    ] + edge_case_rows()
    half_repeated = "p q r " * 10 + " ".join(map(str, range(30)))
    rows += [
        (200, half_repeated),
        (201, half_repeated[:-3]),
        (202, random_text(rng, 49)),
        (203, random_text(rng, 50)),
    ]
    result_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        result_df.select(BASE_COLUMNS), [expected_base_counts(*row) for row in rows]
    )
    failed = {row.doc_id: row.kept for row in result_df.filter("base_failed").collect()}
    assert failed.keys() & {200, 201, 202, 203} == {201, 202} and not any(
        failed.values()
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(
    spark, nothing_is_small
):
    rng = random.Random(2)

    def make_text(n_symbols: int) -> str:
        return random_text(rng, 100).replace(" ", "$ ", n_symbols)

    rows = [(n, make_text(0), "en", "news") for n in range(500, 950)]
    rows += [(n, make_text(rng.randint(40, 60)), "en", None) for n in range(300, 360)]
    rows += [
        (n, make_text(rng.randint(40, 60)), None, f"shop {n}") for n in range(360, 420)
    ]
    group_keys = [
        ("en", "news"),
        ("en", None),
        ("en", "rare"),
        (None, "rare"),
        ("is", "rare"),
    ]
    rows += [(n, make_text(50), *group) for n, group in enumerate(group_keys, 1000)]
    rows += [
        (2000, make_text(0).upper(), "en", "news"),
        (2001, make_text(9), "en", "news"),
    ]
    rows += [
        (2002, make_text(0) + "".join(f"\nmenu\n{n}" for n in range(9)), "en", "news")
    ]
    rows += [(2003, " ".join(map(chr, range(0x4E00, 0x4E60))), "en", "news")]
    rejected_df = apply_quality_rules(documents(spark, rows)).filter("NOT kept")
    assert dict(rejected_df.select("doc_id", "failed_rules").collect()) == {
        1000: ["symbols"],
        1002: ["symbols"],
        1004: ["symbols"],
        2000: ["capitals"],
        2002: ["repeated_lines"],
        2003: ["word_length"],
    }


def test_text_stats_plan_has_no_python_udf_or_shuffle(spark, capsys):
    compute_text_stats(
        spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_sample_document_results_match_sql_and_labels(spark):
    folder = data_dir("sf0.01")
    result_df = quality_verdicts(spark, folder)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        assert_same_rows(
            result_df.select(BASE_COLUMNS), pa.table(conn.sql(BASE_COUNTS_SQL))
        )
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    labelled_df = result_df.filter("n_words >= 50").join(labels_df, "doc_id")
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
