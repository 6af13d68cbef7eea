"""Quality rules with adaptive thresholds per language and source, in pure Spark SQL.

A fixed threshold on word length or symbols only suits one language and one kind of site. Instead,
each metric is summarized per language and source with a Greenwald-Khanna quantile sketch. Sketches
are built per task and then merged, so a large source does not cause skew. A document fails if a
metric lies far outside its group's interquartile range (IQR). Unlike a percentile cutoff, this
removes nothing from a group with no outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spendlens.functions.arrays import let
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SKETCH_ACCURACY = 1000

BASE_COUNTS_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^{_WHITESPACE_CHARS}]+') AS words,
        list_filter(split(body, chr(10)), lambda l: regexp_matches(l, '[^{_WHITESPACE_CHARS}]')) AS lines
    FROM documents
), stored AS MATERIALIZED (FROM split
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM stored)
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM (
        FROM windows WHERE triple IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
    ), range(3) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[{_WHITESPACE_CHARS}]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '{_SYMBOL_PATTERN}')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed
FROM stored LEFT JOIN repeated USING (row_no)
"""


@dataclass(frozen=True)
class QualityRule:
    """A rule that flags high outliers of ``measure``, a SQL expression over ``compute_text_stats``.

    ``min_spread`` is a lower bound on the IQR, needed for example when the metric is zero for most
    documents. A ``two_sided`` rule also flags low outliers.
    """

    name: str
    measure: str
    min_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.06),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.1),
)


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over each full text, without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    """
    text = coalesce("text", lit(""))
    tokenized_docs = docs.select(
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    count_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return tokenized_docs.select("doc_id", "lang", "source", *count_cols)


def apply_quality_rules(
    docs: DataFrame,
    rules: tuple[QualityRule, ...] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, text stats, ``base_failed``, ``kept`` and ``failed_rules`` for every row.

    A document fails the base checks if it has fewer than 50 words (including null or empty text) or
    over half its words are in repeated trigrams. Thresholds are computed from the remaining
    documents as ``iqr_multiplier`` times the IQR beyond the quartiles. A value equal to a threshold
    passes.

    A (language, source) group with fewer than ``min_group_size`` such documents falls back to its
    language's thresholds, then to the corpus-wide ones. A null language or source forms its own
    group. Duplicate rows all count, rows with a null id are evaluated normally, and other columns
    are ignored.
    """
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    text_stats = compute_text_stats(docs)
    metrics = materialize(
        text_stats.selectExpr(
            "* EXCEPT (lang, source)",
            f"{base_failed} AS base_failed",
            "to_json(struct(lang)) AS language",
            "to_json(struct(lang, source)) AS stratum",
        )
    )
    quartiles = materialize(_group_quartiles(metrics, rules, min_group_size))
    failures = array(
        *(when(_is_outlier(rule, iqr_multiplier), rule.name) for rule in rules)
    )
    return (
        join_lookup(metrics, quartiles, ["stratum"], quartiles)
        .withColumn("failed_rules", array_compact(failures))
        .selectExpr(
            *text_stats.drop("lang", "source").columns,
            "base_failed",
            "NOT base_failed AND size(failed_rules) = 0 AS kept",
            "failed_rules",
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes duplicate trigrams adjacent. The hash only speeds up the sort.
    """

    def build_trigram(pos: Column) -> Column:
        trigram = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        digest = F.hash(words[pos], words[pos + 1], words[pos + 2])
        return struct(
            digest.alias("digest"), trigram.alias("triple"), pos.alias("place")
        )

    def find_repeated_positions(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            before = get(sorted_trigrams, index - 1)
            after = get(sorted_trigrams, index + 1)
            return (trigram["triple"] == before["triple"]) | (
                trigram["triple"] == after["triple"]
            )

        return F.filter(sorted_trigrams, is_duplicate)["place"]

    trigrams = transform(sequence(lit(0), size(words) - 3), build_trigram)
    positions = let(sort_array(trigrams), find_repeated_positions)
    covered = flatten(transform(positions, lambda pos: array(pos, pos + 1, pos + 2)))
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def _group_quartiles(
    metrics: DataFrame, rules: tuple[QualityRule, ...], min_group_size: int
) -> DataFrame:
    """Return the row count (``line_count``) and applicable ``quartiles`` for each ``stratum``."""
    sketches = [
        percentile_approx(
            expr(f"if(base_failed, NULL, {rule.measure})"),
            [0.25, 0.75],
            _SKETCH_ACCURACY,
        ).alias(rule.name)
        for rule in rules
    ]
    quartiles_or_null = when(
        count_if(~col("base_failed")) >= min_group_size, struct(*sketches)
    )
    stratum_quartiles = metrics.groupBy("language", "stratum").agg(
        expr("count(*) AS line_count"), quartiles_or_null.alias("own")
    )
    language_quartiles = materialize(
        metrics.groupBy("language").agg(quartiles_or_null.alias("shared"))
    )
    global_quartiles = metrics.agg(struct(*sketches)).scalar()
    return join_lookup(stratum_quartiles, language_quartiles, ["language"]).select(
        "stratum",
        "line_count",
        coalesce("own", "shared", global_quartiles).alias("quartiles"),
    )


def _is_outlier(rule: QualityRule, iqr_multiplier: float) -> Column:
    value = expr(rule.measure)
    quartiles = col("quartiles")[rule.name]
    margin = iqr_multiplier * greatest(
        quartiles[1] - quartiles[0], lit(rule.min_spread)
    )
    too_high = value > quartiles[1] + margin
    return too_high | (value < quartiles[0] - margin) if rule.two_sided else too_high
