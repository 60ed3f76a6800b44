"""Stream endpoints for the keyed user topic: a Kafka subscription or a folder of Parquet dumps.

Both deliver the same columns as ``USER_RECORD_SCHEMA``, so every downstream plan is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.tables import USER_RECORD_SCHEMA

# Fetch once this many bytes are ready, or after this wait, whichever comes first.
MIN_FETCH_BYTES = 5000
MAX_FETCH_WAIT_MS = 120_000


def kafka_source_options(bootstrap_servers: str, topic: str = "users", min_fetch_bytes: int = MIN_FETCH_BYTES,
                         max_fetch_wait_ms: int = MAX_FETCH_WAIT_MS, message_bytes: int = 500,
                         extra: dict | None = None) -> dict:
    """Options of a Kafka subscription that starts a batch once enough messages wait.

    Spark counts waiting messages, not bytes. So a batch starts when about ``min_fetch_bytes``
    have arrived, taken as messages of ``message_bytes`` (see :func:`mean_message_bytes`), or after ``max_fetch_wait_ms``. The consumer's own fetches are left at
    their defaults: a longer fetch wait would run into its request timeout.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "minOffsetsPerTrigger": str(max(1, min_fetch_bytes // message_bytes)),
        "maxTriggerDelay": f"{max_fetch_wait_ms // 1000}s",
    }
    opts.update(extra or {})
    return opts


def mean_message_bytes(records: DataFrame) -> int:
    """Mean size of a topic's messages, from a batch read of it, to set ``message_bytes`` by."""
    size = F.coalesce(F.octet_length("record_key"), F.lit(0)) + F.coalesce(F.octet_length("record_value"), F.lit(0))
    return max(1, round(records.agg(F.avg(size)).first()[0] or 0))


def kafka_user_records(spark: SparkSession, options: dict) -> DataFrame:
    """Subscribe to the user topic, with Kafka's columns renamed to the user-record schema."""
    return from_kafka_columns(spark.readStream.format("kafka").options(**options).load())


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka's record columns (key, value, topic, partition, offset, timestamp, timestampType)
    as the user-record schema; the producer time is kept as wall-clock time."""
    return raw.select(F.col("key").alias("record_key"), F.col("value").alias("record_value"), "topic",
                      F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
                      F.col("timestampType").alias("ts_type"))


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
                max_bytes_per_trigger: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files as they land in ``folder`` (matching ``file_glob``).

    Give ``max_bytes_per_trigger`` or ``max_files_per_trigger`` to bound each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def file_user_records(spark: SparkSession, folder: str, file_glob: str = "*.parquet", **limits) -> DataFrame:
    """Stream Parquet dumps of the user topic; see :func:`file_stream`."""
    return file_stream(spark, folder, USER_RECORD_SCHEMA, file_glob, **limits)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system (HDFS, S3, local)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType = USER_RECORD_SCHEMA,
                 **limits) -> DataFrame:
    """Stream the table ``name`` of a folder of tables, whether it is stored as one file
    (``name.parquet``) or as a folder of part files; new files are picked up as they land."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return file_stream(spark, path, schema, **limits)
    return file_stream(spark, data_dir, schema, f"{name}.parquet", **limits)


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str = "fact_users") -> None:
    """Write (key, value) rows to a Kafka topic from a batch (at-least-once on replay)."""
    (df.selectExpr("fact_key AS key", "fact_value AS value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
