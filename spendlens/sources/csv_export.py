"""CSV exports of saved views.

Each view is written to the partition directory ``view_id=N``. Every part file starts with the
header, and reading the files by part number preserves row order. A small view usually produces one
file, while a view covering a third of the ledger is still written in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from spendlens.operators.ranking import number_materialized_ranges
from spendlens.storage import files
from spendlens.storage.scratch import materialize

# Standard CSV options that preserve text exactly.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_exports(
    sorted_df: DataFrame, views: DataFrame, path: str, headers: Mapping[str, str]
) -> None:
    """Write rows presorted by ``view_id`` to a new directory. Empty views get a header-only file.

    ``headers`` maps column names to CSV header names.
    """
    spark = sorted_df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already; export to a new folder")
    renamed_df = sorted_df.withColumnsRenamed(dict(headers))
    # A session-level maxRecordsPerFile would produce several files with the same part number.
    writer = renamed_df.write.option("maxRecordsPerFile", 0).partitionBy("view_id")
    writer.csv(path, emptyValue="", **_CSV_OPTIONS)

    header = ",".join(name for name in renamed_df.columns if name != "view_id")
    written_partitions = set(files.list_names(spark, path))
    for (partition_dir,) in views.selectExpr("'view_id=' || view_id").toLocalIterator():
        if partition_dir not in written_partitions:
            files.create_text(
                spark, f"{path}/{partition_dir}/part-00000.csv", f"{header}\n"
            )


def read_csv_exports(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all CSV exports under ``path``, including ``view_id``. Empty fields become null."""
    records = spark.read.csv(
        path, schema=f"{schema}, view_id bigint", multiLine=True, **_CSV_OPTIONS
    )
    return records.selectExpr("view_id", "* EXCEPT (view_id)")


def number_records(records: DataFrame) -> DataFrame:
    """Add ``pos``, each record's position in its export, to the output of ``read_csv_exports``.

    Each file is read by a single task, so its records get consecutive IDs. Row counts of the
    preceding files provide the offsets that turn these IDs into positions without re-sorting.
    """
    ordering_columns = {
        "_range": expr(r"int(regexp_extract(_metadata.file_name, r'part-(\d+)', 1))"),
        "_serial": monotonically_increasing_id(),
    }
    materialized_df = materialize(records.withColumns(ordering_columns))
    return number_materialized_ranges(materialized_df, ["view_id"]).drop("group_size")
