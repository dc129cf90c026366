"""Spark session setup for command-line jobs."""

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete unreferenced checkpoint files so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state off the JVM heap so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_spark_session() -> SparkSession:
    """Get or create a session; master, memory and partition counts come from ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName("shelfpulse").config(map=_SETTINGS).getOrCreate()
    )
    sc = spark.sparkContext
    # Streams keep state per shuffle partition, so Spark's default of 200 is slow in local mode.
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark
