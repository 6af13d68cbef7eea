"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two",
    "12 34 !!",
    "same same same same same same same",
    "İstanbul ΟΔΟΣ Straße étude no break   \x1c\x85 ǅ 𝔘 👍🏽 \x00",
    "it's don't '''s <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> ½ ² µ ÿ ¡Sí! a­b",
    "漢字だけの長い文" * 400,
    "x" * 30_000,
    "tab\tand\r\nline\n\n\nline\n" * 50,
]

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = """score kept length piece start offset sequence_id token_ids node row words lines
    label fold savings total sketch fingerprint component_id n_words matches best stratum language
    payload digest capture line_count links root place dim block _salt"""


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi no lu ka si po ve da"
) -> str:
    """Generate ``num_words`` words of one to four random syllables each."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS.split()}
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate and a null ID."""
    long_text = random_text(random.Random(1), 60_000)
    duplicate_row = (first_id + 500, "a row that is there twice over")
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text], first_id))
    return [*rows, duplicate_row, duplicate_row, (None, "a row that has no id at all")]


def connected_components(edges) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest ID in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
