"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spendlens.schema import INPUT_SCHEMAS
from spendlens.storage.ledger import read_ledger


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_input_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger from a data directory and validate its columns."""
    return read_ledger(spark, input_path(data_dir, "ledger_lines"))


def create_input_row(spark: SparkSession, name: str, **values) -> DataFrame:
    """Create a single-row DataFrame with an input table's schema.

    This lets a single request use the same code path as a table of requests.
    """
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    if unknown_fields := sorted(set(values) - set(schema.names)):
        raise TypeError(f"Unknown parameters: {', '.join(unknown_fields)}")
    return spark.range(0, 1, numPartitions=1).select(
        *(
            lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
