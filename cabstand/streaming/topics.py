"""File-based and Kafka topics of unkeyed messages. Consumers read ``message_id``, ``sent_at`` and ``payload``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cabstand.feeds import to_ddl
from cabstand.operators.spread import may_underutilize_cores, repartition_if_small
from cabstand.session import get_parallelism
from cabstand.sources.datasets import MESSAGE_COLUMNS
from cabstand.storage.files import FileSystem
from cabstand.streaming.files import stream_files

_KAFKA_SCHEME = "kafka://"
# The file sink's metadata log. If a directory has one, Spark reads only the files listed in it.
_SINK_METADATA_DIR = "_spark_metadata"


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of the messages in arrival order."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of ``message_id`` and ``payload`` rows."""

    def send(self, messages_df: DataFrame, batch_key: str) -> None:
        """Publish a batch of ``message_id`` and ``payload`` rows. Retries must use the same ``batch_key``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored or archived as a directory of Parquet files, with exactly-once publishing.

    A directory is written either by a single ``writer`` or by ``send``. Mixing the two raises an error, because
    readers would miss messages.
    """

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        messages_df = stream_files(
            spark, self.path, to_ddl(MESSAGE_COLUMNS), self.files_per_batch, csv=False
        )
        if FileSystem(spark, self.path).is_file(self.path) and may_underutilize_cores(
            self._scan(spark)
        ):
            return messages_df.repartition(get_parallelism(spark), "message_id")
        return messages_df

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far as a batch DataFrame."""
        return repartition_if_small(self._scan(spark), "message_id")

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        fs = FileSystem(messages_df.sparkSession, self.path)
        if not fs.exists(f"{self.path}/{_SINK_METADATA_DIR}") and fs.holds_data(
            self.path
        ):
            raise ValueError(f"{self.path} holds another publisher's messages")
        return (
            _with_sent_at(messages_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def send(self, messages_df: DataFrame, batch_key: str) -> None:
        fs = FileSystem(messages_df.sparkSession, self.path)
        batch_path = f"{self.path}/{batch_key}"
        if fs.exists(f"{self.path}/{_SINK_METADATA_DIR}"):
            raise ValueError(f"{self.path} holds another publisher's messages")
        if not fs.exists(batch_path):
            staging_dir = fs.new_folder(self.path, "_sending")
            try:
                _with_sent_at(messages_df).write.parquet(f"{staging_dir}/messages")
                fs.rename(f"{staging_dir}/messages", batch_path)
            finally:
                fs.discard(staging_dir)

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(MESSAGE_COLUMNS)).parquet(
            self.path, recursiveFileLookup=True
        )


def _with_sent_at(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        "message_id", "localtimestamp() AS sent_at", "payload"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. A restarted publisher may resend its last batch."""

    servers: str
    name: str
    messages_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return spark.readStream.load(
            format="kafka", minPartitions=get_parallelism(spark), **options
        ).selectExpr(
            "shiftleft(bigint(partition), 48) + offset AS message_id",
            "CAST(timestamp AS TIMESTAMP_NTZ) AS sent_at",
            "string(value) AS payload",
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            messages_df.selectExpr("payload AS value")
            .writeStream.format("kafka")
            .options(**self._address)
        )

    def send(self, messages_df: DataFrame, batch_key: str) -> None:
        messages_df.selectExpr("payload AS value").write.save(
            format="kafka", mode="append", **self._address
        )

    @property
    def _address(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


def resolve_topic(location: str, batch_limit: int | None = None) -> Topic:
    """Return the topic for a ``kafka://<servers>/<name>`` URI or a directory path.

    ``batch_limit`` caps the size of each micro-batch: in messages for Kafka, or in files for a directory.
    """
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, batch_limit)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name, batch_limit)
