"""Stream sources and sinks.

Production reads and writes Kafka (``kafka_stream``, ``kafka_sink``); the
connector package ``spark-sql-kafka-0-10`` matching the cluster's Spark version
must be on the classpath. ``file_stream`` reads a folder of Parquet files that
hold the same record envelope, which is how the jobs run against stored topic
extracts. Every sink is checkpointed at a caller-given location so a stopped
query resumes where it left off, without repeating or losing rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching
    ``file_glob``) under a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass(frozen=True)
class KafkaTopic:
    """Where a topic lives, plus any ``kafka.*`` client options to pass through."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


def kafka_source_options(topic: KafkaTopic, starting_offsets: str = "earliest") -> dict:
    """Reader options that subscribe to a topic."""
    return {
        "kafka.bootstrap.servers": topic.bootstrap_servers,
        "subscribe": topic.topic,
        "startingOffsets": starting_offsets,
    } | topic.options


def kafka_stream(spark: SparkSession, topic: KafkaTopic, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a topic; rows carry Spark's Kafka envelope."""
    return spark.readStream.format("kafka").options(**kafka_source_options(topic, starting_offsets)).load()


def kafka_sink_options(topic: KafkaTopic, linger_ms: int = 50) -> dict:
    """Writer options for an unkeyed topic; ``value`` must be text or bytes."""
    opts = {
        "kafka.bootstrap.servers": topic.bootstrap_servers,
        "topic": topic.topic,
        "kafka.linger.ms": str(linger_ms),
    }
    opts.update(topic.options)
    return opts


def kafka_sink(df: DataFrame, topic: KafkaTopic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``value`` rows to a topic, checkpointed."""
    writer = df.select("value").writeStream.format("kafka").options(**kafka_sink_options(topic))
    writer = writer.option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def console_sink(df: DataFrame, checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Print every new row untruncated, in append mode, until stopped."""
    writer = df.writeStream.format("console").outputMode("append").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def parquet_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes each
    micro-batch land exactly once across restarts."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _with_trigger(writer, trigger).start()


#: Starts a query that writes a stream: from the stream, a checkpoint folder and a trigger.
Sink = Callable[[DataFrame, str, dict | None], StreamingQuery]


@dataclass(frozen=True)
class StreamRun:
    """How a streaming job runs. Everything has a default, for one run over a stored table.

    source   a stream, or the Kafka topic to subscribe to, instead of the stored table
    folder   keeps the job's results and checkpoint. Another run on the same folder goes on
             where the last one stopped and repeats nothing
    trigger  options of Spark's ``trigger``, such as ``{"processingTime": "10 seconds"}``;
             otherwise the run ends with the rows that are there
    sink     takes what a job appends or publishes instead of a table in ``folder``: a Kafka
             topic, or any function that starts a query
    """

    source: DataFrame | KafkaTopic | None = None
    folder: str | None = None
    trigger: dict | None = None
    sink: KafkaTopic | Sink | None = None

    def start_sink(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Write ``stream`` to the given sink."""
        if isinstance(self.sink, KafkaTopic):
            return kafka_sink(stream, self.sink, checkpoint, self.trigger)
        return self.sink(stream, checkpoint, self.trigger)


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a run-once query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
