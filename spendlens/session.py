"""SparkSession builder with defaults tuned for this library. The defaults do not affect results."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A ledger has a few hundred monthly partitions, which are faster to list on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Ledger data compresses about 10x, so 1 MB is enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs run many short plans. These two settings avoid recompiling the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("spendlens").config(
        map=DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
