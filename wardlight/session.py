"""A Spark session tuned for the library's jobs. Results never depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Two streaming queries keep one state row per admission, so store state on disk rather than on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **ROCKSDB_STATE_STORE_SETTINGS,
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build side's partitions are small, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The publishing jobs run more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wardlight", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. `settings` and cluster config override library defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # Checkpoints contain patient-level data, so have Spark delete them once they are no longer referenced.
    startup_settings = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **(settings or {}),
    }
    sc = SparkContext.getOrCreate(
        SparkConf().setAppName(app_name).setAll(list(startup_settings.items()))
    )
    conf = sc.getConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if not conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of a `with` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
