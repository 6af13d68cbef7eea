"""Resolve the spelling variants of a vendor to a single entity.

Three rules link names, none of which needs pairwise comparison: an exact match after normalizing
case, whitespace and encoding; a corrupt name that matches exactly one intact name; and an entry in
the manually maintained fixes. Each entity is a connected component of the resulting graph. Accents
and legal forms are preserved, because names that differ in them are usually different firms.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
)

from spendlens.operators.names import is_corrupt, match_corrupt_names, count_names
from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize, materialize_for_join


def normalize_vendor_name(name_col: str) -> Column:
    """Normalize the encoding, Unicode form, case and whitespace of a non-null name column."""

    def normalize_nfkc(names: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFKC", n) for n in names.to_pylist()], "string"
        )

    # Repair mojibake: only UTF-8 that was misread as Latin-1 encodes back to valid UTF-8 bytes.
    redecoded = expr(
        rf"if({name_col} RLIKE r'[^\x00-\xFF]', NULL, "
        f"try_validate_utf8(string(encode({name_col}, 'ISO-8859-1'))))"
    )
    normalized = arrow_udf(normalize_nfkc, "string")(coalesce(redecoded, name_col))
    return trim(regexp_replace(lower(normalized), r"(?U)\s+", " "))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each node ``a`` to its component's smallest node ``b``.

    The smallest node itself gets no row. This alternates the large-star and small-star steps of
    Kiveris et al. (2014), which need about log n iterations and never collect a node's neighbours.
    """
    edges = edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        nodes = symmetric_edges.groupBy("node").agg(
            expr("least(min(other), node) AS smallest"), expr("count(*) AS degree")
        )
        if nodes.filter("smallest < node AND degree > 1").isEmpty():
            return edges
        large_star = join_lookup(
            edges,
            materialize_for_join(nodes.selectExpr("node AS b", "smallest")),
            ["b"],
        )
        large_star = materialize(large_star.selectExpr("a", "smallest AS b"))
        roots = materialize_for_join(
            large_star.groupBy("a").agg(F.min("b").alias("root"))
        )
        edges = join_lookup(large_star, roots, ["a"]).selectExpr(
            "if(b = root, a, b) AS a", "root AS b"
        )


def resolve_vendors(ledger: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return one row per vendor spelling in the ledger, with its entity's ``canonical_name``.

    The canonical name is chosen by preferring names that no fix replaces, then intact names, then
    the most frequent. ``matched_by`` is ``same_name``, ``spelling``, ``damage`` or ``name_fix``.
    """
    fixes = fixes.filter("bad_name != good_name")
    name_counts = count_names(ledger, ["vendor"]).selectExpr(
        "name", "line_count", "false AS replaced"
    )
    names = materialize(
        name_counts.union(
            fixes.selectExpr("stack(2, bad_name, 0L, true, good_name, 0L, false)")
        )
        .groupBy("name")
        .agg(expr("sum(line_count) AS line_count"), expr("max(replaced) AS replaced"))
        .withColumn("key", normalize_vendor_name("name"))
    )

    key_counts = (
        names.filter("line_count > 0")
        .groupBy(lit("vendor").alias("dim"), col("key").alias("name"))
        .agg(expr("sum(line_count) AS line_count"))
    )
    repaired_keys = materialize(
        match_corrupt_names(key_counts)
        .filter("candidate_count = 1")
        .selectExpr("damaged_name AS key", "suggested_name AS mended_key")
        .join(names.filter("replaced"), "key", "left_anti")
    )
    fix_edges = fixes.join(names.selectExpr("name AS bad_name", "key AS a"), "bad_name")
    fix_edges = join_lookup(
        fix_edges, names.selectExpr("name AS good_name", "key AS b"), ["good_name"]
    )
    roots = find_connected_components(
        fix_edges.select("a", "b").union(repaired_keys)
    ).toDF("key", "root")

    members = materialize(
        names.join(roots, "key", "left").withColumn("root", coalesce("root", "key"))
    )
    canonical_order = struct(
        "replaced", is_corrupt("name"), -col("line_count"), "name", "key"
    )
    entities = members.groupBy("root").agg(
        F.min(canonical_order).alias("best"),
        expr("count_if(line_count > 0) AS spelling_count"),
        expr("sum(line_count) AS identity_lines"),
    )
    matched_by_sql = """CASE
        WHEN name = best.name THEN 'same_name'
        WHEN key = best.key THEN 'spelling'
        WHEN mended_key = best.key THEN 'damage'
        ELSE 'name_fix'
    END AS matched_by"""
    return (
        join_lookup(
            members.filter("line_count > 0"), materialize_for_join(entities), ["root"]
        )
        .join(repaired_keys, "key", "left")
        .selectExpr(
            "name AS vendor",
            "best.name AS canonical_name",
            matched_by_sql,
            "line_count",
            "spelling_count",
            "identity_lines",
        )
    )
