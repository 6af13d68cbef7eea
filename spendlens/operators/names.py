"""List, search and repair buyer, vendor and category names.

The ``fixes`` lookup table maps each unique ``bad_name`` to its ``good_name``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
)

from spendlens.operators.ranking import top_n_per_group
from spendlens.operators.scopes import with_year
from spendlens.schema import ID_FIELDS, NAME_FIELDS
from spendlens.storage.lookup import count_keys, join_lookup, with_keys
from spendlens.storage.scratch import can_broadcast, materialize, materialize_for_join

MAX_OPTIONS = 1500
MAX_MATCHES = 50

# Placeholder characters left by a failed encoding conversion.
CORRUPTION_MARKERS = "\N{REPLACEMENT CHARACTER}?"
_CORRUPTION_PATTERN = f"[{CORRUPTION_MARKERS}]"

# Matches empty names, extra or unusual whitespace, combining accents, and mojibake
# (UTF-8 decoded as Latin-1).
DIRTY_NAME_PATTERN = (
    r"^$|^ | $|  |[\x00-\x1F\xA0\x{2000}-\x{200F}]|[\x{300}-\x{36F}]|[ÂÃ][\x80-\xBF]"
)

# Lengths of the n-grams used as blocking keys when matching corrupt names.
_NGRAM_LENGTHS = (1, 2, 3, 5)


def is_corrupt(column: str) -> Column:
    """Return whether the column's value contains a corruption marker."""
    return col(column).rlike(_CORRUPTION_PATTERN)


def unpivot_names(rows: DataFrame, fields: Sequence[str] = NAME_FIELDS) -> DataFrame:
    """Unpivot the name columns into (``dim``, ``name``) rows, dropping null names."""
    return rows.unpivot([], list(fields), "dim", "name").filter("name IS NOT NULL")


def count_names(ledger: DataFrame, fields: Sequence[str] = NAME_FIELDS) -> DataFrame:
    """Return the ``line_count`` for each distinct ``dim`` and ``name``."""
    return (
        unpivot_names(ledger, fields)
        .groupBy("dim", "name")
        .agg(expr("count(*) AS line_count"))
    )


def repair_names(
    rows: DataFrame, fixes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace known bad names in ``columns`` by exact match, without following fix chains.

    If ``fixes`` is too large to broadcast, joining it would shuffle ``rows`` once per column. It is
    therefore first filtered to the fixes each column needs, which are few for buyers and
    categories. That takes an extra scan of the names, so ``rows`` should be materialized.
    """
    fixes = fixes.selectExpr("bad_name AS name", "good_name AS _good")
    if can_broadcast(fixes):
        for column in columns:
            rows = _apply_fix(
                rows.join(fixes.toDF(column, "_good"), column, "left"), column
            )
        return rows

    name_counts = materialize(count_names(rows, columns).join(fixes, "name", "left"))
    for column in columns:
        key_counts = name_counts.filter(col("dim") == column).withColumnRenamed(
            "name", column
        )
        column_fixes = materialize_for_join(
            key_counts.filter("_good IS NOT NULL").select(column, "_good")
        )
        rows = _apply_fix(
            join_lookup(rows, column_fixes, [column], key_counts, "left"), column
        )
    return rows


def _apply_fix(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, coalesce("_good", column)).drop("_good")


def search_names(ledger: DataFrame, query: str, limit: int = MAX_MATCHES) -> DataFrame:
    """Return the first names per dimension containing ``query``, ignoring case but not accents."""
    # Referencing line_count prevents predicate pushdown, so each name is lowercased only once.
    lowercase_name = expr("lower(if(line_count > 0, name, NULL))")
    matches = count_names(ledger).filter(lowercase_name.contains(lower(lit(query))))
    return top_n_per_group(matches, ["dim"], ["name"], limit).select(
        "dim", "pos", "name"
    )


def get_distinct_names(
    rows: DataFrame, dim: str, limit: int = MAX_OPTIONS
) -> DataFrame:
    """Return the first ``limit`` distinct names of one dimension, in sorted order."""
    return rows.select(dim).dropna().distinct().orderBy(dim).limit(limit)


def list_options(
    ledger: DataFrame, flags: DataFrame, limit: int = MAX_OPTIONS
) -> DataFrame:
    """List filter options for the ledger and flags: all years and the first names per dimension."""

    def get_distinct_values(rows: DataFrame, source: str) -> DataFrame:
        values = unpivot_names(rows.withColumn("year", expr("string(year)")), dims)
        return values.distinct().withColumn("source", lit(source))

    dims = ["year", *NAME_FIELDS]
    values = materialize(
        get_distinct_values(with_year(ledger), "ledger").union(
            get_distinct_values(flags, "flags")
        )
    )
    names = top_n_per_group(
        values.filter("dim != 'year'"), ["source", "dim"], ["name"], limit
    )
    years = values.filter("dim = 'year'").selectExpr(
        "*", "row_number() OVER (PARTITION BY source ORDER BY int(name)) AS pos"
    )
    return names.unionByName(years).selectExpr(
        "source", "dim", "name AS option_value", "pos"
    )


def match_corrupt_names(name_counts: DataFrame) -> DataFrame:
    """Count the intact matches for each corrupt name from ``count_names`` and suggest one.

    A corruption marker matches any single non-ASCII character. Only names with the same ASCII
    skeleton (``outline``) can match, so only their non-ASCII ``letters`` need to be compared.
    """
    corrupt_names, masked_candidates = build_match_candidates(name_counts)
    candidates = masked_candidates.groupBy("outline", "run", "letters").agg(
        expr("count(*) AS candidate_count"),
        expr("min_by(name, struct(-line_count, name)) AS suggested_name"),
    )
    return corrupt_names.join(
        candidates, ["outline", "run", "letters"], "left"
    ).selectExpr(
        "dim",
        "name AS damaged_name",
        "line_count",
        "nvl(candidate_count, 0) AS candidate_count",
        "suggested_name",
    )


def build_match_candidates(name_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the corrupt names and their intact candidates, masked to allow an equi-join.

    Each corrupt name is blocked on the marker-free positional n-gram (``run``) that the fewest
    intact names share. Only names in that block are tried, once per marker pattern. This avoids
    pairwise comparison, even for non-ASCII scripts, where many names share the same ``outline``.
    """
    blocking_keys = ["outline", "run"]
    outline = concat_ws(" ", "dim", regexp_replace("name", r"[^\x00-\x7F]", "?"))
    letters = regexp_replace(
        regexp_replace("name", r"[\x00-\x7F&&[^?]]", ""), _CORRUPTION_PATTERN, "?"
    )
    keyed_names = name_counts.select("dim", "name", "line_count").withColumns(
        {"outline": sha2(outline, 224), "letters": letters}
    )
    corrupt_names = materialize(keyed_names.filter(is_corrupt("name")))
    intact_names = with_keys(
        keyed_names.filter(~is_corrupt("name")),
        corrupt_names.select("outline").distinct(),
    )
    intact_ngrams = materialize(intact_names.withColumn("run", _explode_ngrams()))
    block_sizes = materialize(count_keys(intact_ngrams, blocking_keys))

    corrupt_ngrams = corrupt_names.withColumn("run", _explode_ngrams()).filter(
        "NOT contains(run, '?')"
    )
    corrupt_names = materialize(
        join_lookup(
            corrupt_ngrams,
            block_sizes.withColumnRenamed("line_count", "offers"),
            blocking_keys,
            how="left",
        )
        .groupBy(*corrupt_names.columns)
        .agg(expr("min(struct(nvl(offers, 0), run)).run AS run"))
    )
    masks = corrupt_names.selectExpr(
        *blocking_keys, "regexp_replace(letters, '[^?]', '.') AS stencil"
    )
    masked_letters = "zip_with(split(letters, ''), split(stencil, ''), (own, s) -> if(s = '?', s, own))"
    candidates = join_lookup(
        intact_ngrams,
        materialize_for_join(masks.distinct()),
        blocking_keys,
        block_sizes,
    )
    return corrupt_names, candidates.withColumn(
        "letters", expr(f"array_join({masked_letters}, '')")
    )


def _explode_ngrams() -> Column:
    """Explode ``letters`` into n-grams prefixed with their offset, plus one empty n-gram."""
    ngrams_at_offset = ", ".join(
        f"at || concat_ws('', slice(each, at + 1, {n}))" for n in _NGRAM_LENGTHS
    )
    all_ngrams = f"flatten(transform(each, (letter, at) -> array({ngrams_at_offset})))"
    ngram_array = f"transform(array(split(letters, '')), each -> {all_ngrams})[0]"
    return expr(f"explode(array_union({ngram_array}, array('')))")


def propose_fixes(ledger: DataFrame, fixes: DataFrame) -> DataFrame:
    """Suggest a replacement for each corrupt name not yet covered by ``fixes``."""
    known_bad_names = fixes.selectExpr("bad_name AS damaged_name")
    matches = match_corrupt_names(materialize(count_names(ledger)))
    return matches.join(known_bad_names, "damaged_name", "left_anti").select(
        *matches.columns
    )


def propose_fixes_from_ids(provider_lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """Suggest fixes that map each spelling to the canonical name for its provider ID.

    The canonical name is never corrupt, dirty or itself replaced by a fix, so no suggestion creates
    a cycle. IDs with no eligible spelling are skipped. Existing fix targets are preferred, then
    mixed-case spellings, then the most frequent. Spellings that occur under several IDs are
    ambiguous and are skipped, as are those that already have a fix.
    """
    stack_args = ", ".join(
        f"'{dim}', {id_field}, {dim}" for dim, id_field in zip(NAME_FIELDS, ID_FIELDS)
    )
    spellings = materialize(
        provider_lines.selectExpr(
            f"stack({len(NAME_FIELDS)}, {stack_args}) AS (dim, id, name)"
        )
        .filter("id IS NOT NULL AND name IS NOT NULL")
        .groupBy("dim", "id", "name")
        .agg(expr("count(*) AS line_count"))
    )
    fix_targets = fixes.selectExpr("good_name AS name", "true AS endorsed").distinct()
    preference = "struct(endorsed IS NULL, name IN (upper(name), lower(name)), -line_count, name)"
    canonical = (
        spellings.filter(~is_corrupt("name") & ~col("name").rlike(DIRTY_NAME_PATTERN))
        .join(fixes.selectExpr("bad_name AS name"), "name", "left_anti")
        .join(fix_targets, "name", "left")
        .groupBy("dim", "id")
        .agg(
            expr(f"min_by(name, {preference}) AS good_name"),
            expr(f"min_by(line_count, {preference}) AS good_lines"),
        )
    )
    spelling_ids = spellings.groupBy(col("name").alias("bad_name")).agg(
        expr("max(dim) AS dim"),
        expr("if(count(*) = 1, max(id), NULL) AS id"),
        expr("sum(line_count) AS bad_lines"),
    )
    return (
        join_lookup(
            spelling_ids,
            materialize_for_join(canonical),
            ["dim", "id"],
            count_keys(spellings, ["dim", "id"]),
        )
        .filter("bad_name != good_name")
        .join(fixes.select("bad_name"), "bad_name", "left_anti")
        .selectExpr(
            "dim",
            "id AS provider_id",
            "bad_name",
            "good_name",
            "bad_lines",
            "good_lines",
        )
    )


def resolve_fix_chains(fixes: DataFrame) -> DataFrame:
    """Resolve each fix chain to its ``final_name``, flagging cycles with ``in_loop``.

    Uses pointer jumping: each iteration extends every unresolved path with the path from its
    current endpoint, so a chain of length n takes log n iterations. Every suffix of a chain is also
    a chain, so once an iteration resolves nothing, all remaining paths must lead into a cycle.
    """
    bad_names = fixes.selectExpr("bad_name AS good_name", "true AS goes_on")
    paths = join_lookup(fixes, bad_names, ["good_name"], how="left").selectExpr(
        "bad_name", "good_name AS reached", "1L AS hops", "goes_on IS NULL AS finished"
    )
    prev_unresolved_count = None
    while True:
        paths = materialize(paths)
        unresolved_count = paths.filter("NOT finished").count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        next_paths = paths.selectExpr(
            "bad_name AS reached", "struct(reached, hops, finished) AS next"
        )
        extended_paths = join_lookup(
            paths.filter("NOT finished"), next_paths, ["reached"]
        )
        paths = paths.filter("finished").union(
            extended_paths.selectExpr(
                "bad_name", "next.reached", "hops + next.hops", "next.finished"
            )
        )
    return paths.selectExpr(
        "bad_name",
        "if(finished, reached, NULL) AS final_name",
        "int(if(finished, hops, NULL)) AS hops",
        "NOT finished AS in_loop",
    )


def count_lines_per_name(ledger: DataFrame) -> DataFrame:
    """Count the lines with each ``name`` in any dimension, counting a line once per name."""
    deduplicated_names = ledger.selectExpr(
        "buyer",
        "nullif(vendor, buyer) AS vendor",
        "nullif(nullif(category, buyer), vendor) AS category",
    )
    return (
        unpivot_names(deduplicated_names)
        .groupBy("name")
        .agg(expr("count(*) AS line_count"))
    )


def audit_fixes(ledger: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return each fix's resolved name and the number of ledger lines it affects."""
    line_counts = count_lines_per_name(ledger).withColumnRenamed("name", "bad_name")
    return (
        resolve_fix_chains(fixes)
        .join(line_counts, "bad_name", "left")
        .fillna(0, ["line_count"])
    )
