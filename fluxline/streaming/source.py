"""Streaming sources: the live message topic, or a replay of a landed copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = ["kafka_offset", "kafka_partition", "topic", "msg_key", "msg_value", "broker_ts", "timestamp_type"]


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a message topic (newest offsets by default) with the landed-table columns.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return landed_columns(reader.load())


def landed_columns(messages: DataFrame) -> DataFrame:
    """Messages as a topic reader gives them, under the landed table's column names."""
    return messages.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
        F.col("timestampType").alias("timestamp_type"),
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "plant_feed",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a landed table, in file order, as a topic replay.

    The table may be one file or a folder of files.  The schema is the stored
    table's own; nothing is inferred from the data.
    """
    path = f"{data_dir}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if is_folder(spark, path):
        data_dir = path
    else:
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``msg_key``/``msg_value`` rows to a topic, as a batch or as a stream."""
    out = df.select(F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"))
    if df.isStreaming:
        return (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
