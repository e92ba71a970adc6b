"""Spark session setup for the CLI."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Each default applies only if not already set by spark-submit or the cluster configuration.
DEFAULT_SPARK_CONF = {
    "spark.app.name": "rotunda",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Response bodies compress 10x and are expensive to parse, so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A response body can be several megabytes, and Spark's default batch size is 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session() -> SparkSession:
    """Return the active session, or create one with this package's defaults."""
    # SparkConf only picks up spark-submit settings after the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for name, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
