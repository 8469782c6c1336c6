"""Helpers for simulating cluster failures."""

from pyspark.sql import SparkSession


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
