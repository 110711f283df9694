"""Streaming sources with the broker table's columns."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.session import shared_folder

BROKER_COLUMNS = "message_id bigint, topic string, kafka_partition int, kafka_offset bigint, message_key string, value string, broker_time timestamp"


def broker_file_stream(spark: SparkSession, folder: str, file_glob: str = "broker_messages*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed broker tables of ``folder``, each a file or a folder of files, read as a stream (declared schema, no inference)."""
    r = spark.readStream.schema(BROKER_COLUMNS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(f"{folder.rstrip('/')}/{file_glob}")


def broker_kafka_stream(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """A Kafka subscription mapped to the broker columns (needs the Kafka connector on the classpath)."""
    k = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
    )
    # Offsets repeat across topics and partitions; the id hashes all three.
    return k.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_time"),
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs and checkpoints, under the session's shared folder."""
    return os.path.join(shared_folder(spark), "rigline-runs", f"{name}-{uuid.uuid4().hex[:12]}")
