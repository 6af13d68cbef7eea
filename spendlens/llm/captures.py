"""Assemble WARC records into captures: one nested row per HTTP transaction.

The records of a capture are linked by ``WARC-Concurrent-To``. They need not be adjacent or in the
same file, and the direction of the reference varies by crawler, so they are joined on record id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from spendlens.storage.lookup import count_keys, join_lookup
from spendlens.storage.scratch import materialize


def assemble_captures(records: DataFrame, max_records: int = 1000) -> DataFrame:
    """Group WARC records into captures.

    Returns ``capture_id``, ``part``, ``response`` (a response or revisit), ``requests`` and
    ``metadata``. The last three hold records with all input columns, of which ``warc_type``,
    ``record_id`` and ``concurrent_to`` are required. The input is read twice, so it should be
    materialized.

    A request or metadata record belongs to the response that it references first, that references
    it, or that is linked to the request it references. Unmatched records go into a capture with a
    null response. Records are deduplicated by id. Those of other types or with a null id are
    dropped.

    A capture with more than ``max_records`` request and metadata records is split into rows of
    about that size, numbered by ``part``. The response is in part 0.
    """
    nested = records.filter("record_id IS NOT NULL").select(
        "warc_type", "record_id", "concurrent_to", struct("*").alias("record")
    )
    responses = nested.filter("warc_type IN ('response', 'revisit')")
    related_records = (
        nested.filter("warc_type IN ('request', 'metadata')")
        .dropDuplicates(["record_id"])
        .withColumn("named", expr("nvl(get(concurrent_to, 0), record_id)"))
    )
    related_records = materialize(related_records.drop("concurrent_to"))
    aliases = materialize(_get_response_aliases(responses, related_records))
    assigned = join_lookup(related_records, aliases, ["named"], how="left").selectExpr(
        "nvl(response_id, named) AS capture_id", "warc_type", "record_id", "record"
    )
    oversized = materialize(
        count_keys(assigned, ["capture_id"]).filter(f"line_count > {max_records}")
    )
    part_expr = f"int(nvl(pmod(xxhash64(record_id), ceil(line_count / {max_records})), 0)) AS part"
    with_parts = join_lookup(
        assigned, oversized, ["capture_id"], oversized, "left"
    ).selectExpr("capture_id", part_expr, "warc_type", "record")

    def build_collect_expr(warc_type: str) -> str:
        comparator = "(a, b) -> if(a.record_id < b.record_id, -1, int(a.record_id > b.record_id))"
        return f"array_sort(collect_list(record) FILTER (WHERE warc_type = '{warc_type}'), {comparator})"

    return (
        responses.selectExpr(
            "record_id AS capture_id", "0 AS part", "'' AS warc_type", "record"
        )
        .union(with_parts)
        .groupBy("capture_id", "part")
        .agg(
            expr("first(record) FILTER (WHERE warc_type = '') AS response"),
            expr(f"{build_collect_expr('request')} AS requests"),
            expr(f"{build_collect_expr('metadata')} AS metadata"),
        )
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Build an archive inventory with one row per capture that has a response or a revisit.

    Returns ``page_id`` (from the capture's metadata), ``payload_bytes`` and the SHA-256
    ``payload_digest`` of the payload as read, ``record_type``, ``refers_to`` (a revisit's original
    page), ``target_uri`` and ``request_line``. A revisit takes its size and digest from the
    original response; both are null if that response is not in the input.
    """
    page_id_expr = "regexp_extract(string(payload), '(?m)^page-id: (.*)')"
    projected = materialize(
        records.selectExpr(
            "warc_type",
            "record_id",
            "concurrent_to",
            "refers_to",
            "if(warc_type IN ('response', 'revisit'), target_uri, NULL) AS target_uri",
            "if(warc_type = 'response', bigint(length(payload)), NULL) AS payload_bytes",
            "if(warc_type = 'response', sha2(payload, 256), NULL) AS payload_digest",
            r"if(warc_type = 'request', regexp_substr(http_headers, '^.*'), NULL) AS request_line",
            f"if(warc_type = 'metadata', try_cast({page_id_expr} AS bigint), NULL) AS page_id",
        )
    )
    pages = materialize(
        assemble_captures(projected)
        .filter("response IS NOT NULL")
        .selectExpr(
            "capture_id",
            "array_min(metadata.page_id) AS page_id",
            "response.payload_bytes",
            "response.payload_digest",
            "response.warc_type AS record_type",
            "response.refers_to AS original_id",
            "response.target_uri",
            "get(requests.request_line, 0) AS request_line",
        )
    )
    responses = pages.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "capture_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = pages.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = join_lookup(revisits, originals, ["original_id"], how="left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "target_uri",
        "request_line",
    )


def _get_response_aliases(
    responses: DataFrame, related_records: DataFrame
) -> DataFrame:
    """Map each referenced id (``named``) that is not a response's own id to its ``response_id``."""
    response_refs = responses.selectExpr(
        "explode(concurrent_to) AS named", "record_id AS target"
    )
    requests = related_records.filter("warc_type = 'request' AND named != record_id")
    request_refs = requests.selectExpr("record_id AS named", "named AS target")
    return (
        response_refs.union(request_refs)
        .groupBy("named")
        .agg(F.min("target").alias("response_id"))
        .join(related_records.select("named").distinct(), "named", "left_semi")
        .join(
            responses.selectExpr("record_id AS named").distinct(), "named", "left_anti"
        )
    )
