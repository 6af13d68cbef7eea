"""Ingestion steps from downloads to typed chunks. Each writes its output and any rejected records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendlens.operators.windows import invalid_requests, split_into_months
from spendlens.schema import FIELDS
from spendlens.sources.delimited import find_malformed_records
from spendlens.sources.exports import FILE_KINDS, filter_by_kind, read_exports
from spendlens.sources.landing import land_responses, get_latest_response_ids
from spendlens.storage.ledger import MonthlyLedger
from spendlens.storage.lookup import without_keys
from spendlens.storage.scratch import (
    materialize,
    materialize_for_join,
    scratch_scope,
    ensure_parallelism,
)
from spendlens.storage.table import Table


def validate_and_split_requests(requests: DataFrame, rejected_path: str) -> DataFrame:
    """Write requests with an invalid date range to ``rejected_path`` and split the rest by month."""
    Table(requests.sparkSession, rejected_path).overwrite(invalid_requests(requests))
    return split_into_months(requests)


def store_downloads(responses: DataFrame, files_path: str, log_path: str) -> DataFrame:
    """Write each load's landed files and a log of all responses, and return the log.

    Files are stored as rows with the ``raw_files`` schema, because listing millions of small objects
    is slow and archive member names are unsafe as paths. Files are deduplicated by load and name,
    keeping the latest response. Each archive is opened once, and retained content is not shuffled.
    """
    spark = responses.sparkSession
    log_table = Table(spark, log_path)
    with scratch_scope(spark):
        attempts = materialize(land_responses(ensure_parallelism(responses)))
        log_table.overwrite(
            attempts.selectExpr(
                "* EXCEPT (content)",
                "bigint(length(content)) AS byte_count",
                "sha2(content, 256) AS sha256",
            )
        )
        landed = attempts.filter("status = 'landed'")
        latest_ids = get_latest_response_ids(landed, ["load_id", "file_name"])
        superseded_ids = materialize_for_join(
            landed.select("response_id").join(latest_ids, "response_id", "left_anti")
        )
        latest_files = without_keys(landed, superseded_ids).selectExpr(
            "response_id AS file_id",
            "load_id",
            "file_name",
            "fetched_at AS modified_at",
            "content",
        )
        Table(spark, files_path).overwrite(latest_files.sortWithinPartitions("load_id"))
    return log_table.read()


def convert_files(
    files: DataFrame, chunks_path: str, kinds: Sequence[str] = FILE_KINDS
) -> DataFrame:
    """Write the output of ``read_exports`` partitioned by status, and return the written table.

    Typed lines go to the ``status=ok`` partition. Every other file is recorded as a single row
    under its own status, so each file is parsed once and one write commits both.
    """
    chunks = Table(files.sparkSession, chunks_path, partition_by="status")
    chunks.overwrite(read_exports(ensure_parallelism(files), kinds))
    return chunks.read()


def combine_files(files: DataFrame, ledger: MonthlyLedger) -> None:
    """Overwrite a ledger with the lines of all ``ok`` files, partitioned by payment month.

    Extra columns are stored as header-value pairs to support arbitrary headers.
    """
    ledger.overwrite(
        read_exports(ensure_parallelism(files))
        .filter("status = 'ok'")
        .select(*FIELDS, "extra")
    )


def quarantine_records(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Write malformed records from delimited files to the quarantine table, and return it."""
    quarantine = Table(files.sparkSession, quarantine_path)
    quarantine.overwrite(
        find_malformed_records(filter_by_kind(ensure_parallelism(files), ["delimited"]))
    )
    return quarantine.read()
