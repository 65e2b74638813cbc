"""Message topics backed by Kafka or by a directory of Parquet files with the same schema."""

from dataclasses import dataclass
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from orderloom.functions.times import timestamp_literal, to_micros
from orderloom.schema import MESSAGE_SCHEMA
from orderloom.session import configure
from orderloom.sources.files import Location

MESSAGES_PER_TRIGGER = 1000
FILES_PER_TRIGGER = 1000


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str

    def stream_options(self, limit: int | None = None) -> dict[str, str]:
        """Return connector options for reading from the earliest offset, at most ``limit`` messages per trigger."""
        return self._subscription() | {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(limit or MESSAGES_PER_TRIGGER),
        }

    def publish_options(self) -> dict[str, str]:
        """Return producer options that require acks from all in-sync replicas and retry a send up to 3 times."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }

    def stream(self, limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, at most ``limit`` messages per trigger."""
        reader = configure(self.spark).readStream.format("kafka")
        return from_kafka_records(reader.options(**self.stream_options(limit)).load())

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the retained messages as a batch, optionally starting at the broker timestamp ``since``."""
        reader = (
            configure(self.spark).read.format("kafka").options(**self._subscription())
        )
        if since is not None:
            reader = reader.options(
                startingTimestamp=to_micros(since) // 1000,
                startingOffsetsByTimestampStrategy="latest",
            )
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with ``msg_key`` and ``msg_value`` columns."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.publish_options()).save()

    def _subscription(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used as an archive or in place of Kafka when there is no broker."""

    spark: SparkSession
    path: str

    def stream(self, limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, oldest file first, at most ``limit`` files per trigger."""
        path = self.path
        if Location(self.spark, path).is_file():
            # The file stream source only accepts a single file as a glob pattern.
            parent, sep, name = path.rpartition("/")
            path = f"{parent}{sep}{{{name}}}"
        reader = configure(self.spark).readStream.schema(MESSAGE_SCHEMA)
        return reader.option("maxFilesPerTrigger", limit or FILES_PER_TRIGGER).parquet(
            path, recursiveFileLookup=True
        )

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the messages as a batch, optionally starting at the broker timestamp ``since``."""
        messages = (
            configure(self.spark)
            .read.schema(MESSAGE_SCHEMA)
            .parquet(self.path, recursiveFileLookup=True)
        )
        return (
            messages
            if since is None
            else messages.where(col("broker_ts") >= timestamp_literal(since))
        )

    def exists(self) -> bool:
        """Return whether the topic directory exists."""
        return Location(self.spark, self.path).exists()

    def create(self) -> "FolderTopic":
        """Create the topic directory if it does not exist."""
        Location(self.spark, self.path).make_folder()
        return self

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and broker timestamp."""
        messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with ``msg_key`` and ``msg_value`` columns. Only one publisher may write at a time.

        Each write task acts as one topic partition and continues from its end offset, which avoids a shuffle.
        """
        end_offsets = (
            self.create()
            .read()
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("end"))
        )
        partition_id = spark_partition_id().cast("bigint")
        # The generated ID holds the partition ID in its upper bits and the row index in the lower 33.
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        indexed_df = messages.withColumns(
            {"msg_partition": partition_id, "place": row_index}
        )
        # Safe to broadcast: the end offsets have one row per task of the most parallel earlier write.
        self.append(
            indexed_df.join(
                broadcast(end_offsets), "msg_partition", "left"
            ).withColumns(
                {
                    "msg_offset": coalesce("end", lit(0)) + col("place"),
                    "broker_ts": date_trunc("millisecond", current_timestamp()),
                }
            )
        )


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other path."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(spark, uri)
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {uri}")
    return KafkaTopic(spark, parts.netloc, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the library's message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("timestamp").alias("broker_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
