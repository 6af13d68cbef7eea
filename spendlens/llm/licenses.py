"""Detect license texts and notices using the Dice coefficient over word bigrams, in pure Spark SQL.

A notice is usually one line of a long document, so templates are compared with passages: every
sentence, line and paragraph, and the full text. Two exact bounds prune the comparisons. To reach a
coefficient of at least t, a passage with a bigrams and a template with b bigrams must

- have sizes within a factor of t / (2 - t), so only templates of similar size are compared;
- share at least b * t / (2 - t) bigrams, so the text must contain one of the template's longest
  words. Most texts fail this keyword prefilter and are never split into passages.

The templates are embedded in the query plan as a literal, so no join or shuffle is needed.
"""

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from spendlens.functions.arrays import let
from spendlens.llm.license_templates import LicenseTemplate, standard_templates

# Paragraph, line and sentence boundaries. A line with only comment markers counts as blank.
_PASSAGE_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"\n|(?<=[.!?])\s")

_TEMPLATE_TYPE = (
    "array<struct<rank: int, license: string, terms: string, bigrams: array<string>>>"
)
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.85,
) -> DataFrame:
    """Detect the licenses declared anywhere in each row's ``text``.

    Returns ``doc_id``; the best match's ``license``, ``terms``, ``dice`` and ``passage`` (null if
    nothing matches); and ``licenses``, the sorted licenses that best match at least one passage.
    Text is lowercased, non-alphanumeric characters act as separators and "licence" is normalized to
    "license". Ties are broken by the longer template, then by template order.

    Null or empty texts and templates with fewer than two words never match. Duplicate rows and rows
    with a null id are scanned normally. Other columns are ignored.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    min_ratio = min_dice / (2 - min_dice) - _EPSILON
    records = [
        {"rank": -index, "license": license, "terms": terms, "bigrams": bigrams}
        for index, (license, terms, text) in enumerate(
            standard_templates() if templates is None else templates
        )
        if (bigrams := template_bigrams(text))
    ]
    template_array = from_json(lit(json.dumps(records)), _TEMPLATE_TYPE)
    keywords = sorted(
        {
            word
            for record in records
            for word in _select_prefilter_keywords(record["bigrams"], min_ratio)
        }
    )

    def has_keyword(text: Column) -> Column:
        return exists(_tokenize(text), lambda word: word.isin(keywords))

    def find_best_match(passage: Column) -> Column:
        def match_templates(passage_bigrams: Column) -> Column:
            candidates = F.filter(
                template_array,
                lambda t: _passes_size_filter(passage_bigrams, t["bigrams"], min_ratio),
            )
            return array_max(
                transform(
                    candidates, lambda t: _score_match(passage, passage_bigrams, t)
                )
            )

        return let(let(_tokenize(passage), _bigrams), match_templates)

    text = col("text")
    passages = array_distinct(
        concat(
            array(text), *(split(text, pattern) for pattern in _PASSAGE_SPLIT_PATTERNS)
        )
    )
    matches = F.filter(
        transform(F.filter(passages, has_keyword), find_best_match),
        lambda match: match["dice"] >= min_dice,
    )
    return (
        docs.select("doc_id", when(has_keyword(text), matches).alias("matches"))
        .selectExpr("doc_id", "matches", "array_max(matches) AS best")
        .selectExpr(
            "doc_id",
            "best.license",
            "best.terms",
            "best.dice",
            "best.passage",
            "nvl(sort_array(array_distinct(matches.license)), array()) AS licenses",
        )
    )


def template_bigrams(text: str) -> list[str]:
    """Return a template's distinct bigrams, using the same normalization as for passages."""
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return sorted(set(map(" ".join, zip(words, words[1:]))))


def _select_prefilter_keywords(bigrams: list[str], min_ratio: float) -> list[str]:
    """Select keywords from more bigrams than a match can miss, so every match contains one."""
    max_missing = len(bigrams) - math.ceil(len(bigrams) * min_ratio)
    longer_words = (max(bigram.split(), key=len) for bigram in bigrams)
    return sorted(longer_words, key=len, reverse=True)[: max_missing + 1]


def _tokenize(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    pairs = transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))
    return array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def _passes_size_filter(
    bigrams: Column, other_bigrams: Column, min_ratio: float
) -> Column:
    return F.size(bigrams).between(
        F.size(other_bigrams) * min_ratio, F.size(other_bigrams) / min_ratio
    )


def _score_match(passage: Column, passage_bigrams: Column, template: Column) -> Column:
    """Build a match struct that sorts higher for better matches. Ties favor the shorter passage."""
    size = F.size(template["bigrams"])
    dice = (
        2
        * F.size(array_intersect(passage_bigrams, template["bigrams"]))
        / (F.size(passage_bigrams) + size)
    )
    return struct(
        dice.alias("dice"),
        size.alias("size"),
        template["rank"].alias("rank"),
        (-octet_length(passage)).alias("brevity"),
        template["license"].alias("license"),
        template["terms"].alias("terms"),
        passage.alias("passage"),
    )
