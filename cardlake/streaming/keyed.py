"""A keyed result table for streaming aggregates in update mode.

Each micro-batch of an update-mode aggregate carries the new values of the keys
it changed. ``foreachBatch`` stores them under ``<path>/batch_id=<n>``, replacing
that folder, so a micro-batch replayed after a failure rewrites the same rows
instead of adding them again. The current table is the latest stored version of
each key, selected with one grouped ``max_by`` over the batch id.

Compaction writes the latest versions to ``<path>/_compacted/upto-<n>``. From when that is
complete, readers take it and only the batches after ``n``, while the stream goes on
writing batches as before. What it replaces is no longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from cardlake.sources.files import exists, finished_folders

BATCH_COLUMN = "batch_id"
# Spark's readers pass over names with a leading underscore.
_COMPACTED = "_compacted"
_UPTO = "upto-"


def create_keyed(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make sure that a keyed table exists, so that it reads back as empty before its first batch."""
    empty = StructType([*schema.fields]).add(BATCH_COLUMN, LongType())
    spark.createDataFrame([], empty).write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)


def write_versions(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store the new versions of some keys as one batch, in place of what that batch stored before."""
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def start_keyed_updates(aggregate: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode into a keyed table at ``path``.

    ``then`` gets each batch and its id once it is stored. It may see a batch again after a failure.
    """
    create_keyed(aggregate.sparkSession, path, aggregate.schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_versions(batch, batch_id, path)
        if then is not None:
            then(batch, batch_id)

    return (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _versions(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """The newest compacted table, if any, and every version written since."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields]).add(BATCH_COLUMN, LongType()))
    compacted = [int(name.removeprefix(_UPTO)) for name in finished_folders(spark, f"{path}/{_COMPACTED}")]
    if not compacted:
        return reader.parquet(path)
    table = reader.parquet(f"{path}/{_COMPACTED}/{_UPTO}{max(compacted)}")
    if not exists(spark, f"{path}/_SUCCESS"):  # no stream has written here
        return table
    since = reader.parquet(path).where(F.col(BATCH_COLUMN) > max(compacted))
    return table.unionByName(since.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long")))


def latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The version with the largest batch id of every key, all columns unchanged."""
    values = [c for c in versions.columns if c not in keys]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("latest"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"latest.{c}").alias(c) for c in versions.columns])


def read_keyed(spark: SparkSession, path: str, keys: list[str], columns: list[str],
               schema: StructType | None = None) -> DataFrame:
    """The latest stored version of every key, with ``columns`` in order.

    With the ``schema`` of the stored columns, a table without rows is empty.
    """
    return latest_versions(_versions(spark, path, schema), keys).select(*columns)


def write_compacted(versions: DataFrame, path: str, keys: list[str]) -> None:
    """Make the latest of ``versions`` the compacted table at ``path``. If this fails, readers go
    on with what they had. Without versions nothing is written."""
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return
    (
        latest_versions(versions, keys)
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(f"{path}/{_COMPACTED}/{_UPTO}{newest}")
    )


def compact_keyed(spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None) -> None:
    """Compact a keyed table, whatever stream writes it. Nothing happens if no batch was written
    since the last time."""
    versions = _versions(spark, path, schema)
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is not None and not exists(spark, f"{path}/{_COMPACTED}/{_UPTO}{newest}/_SUCCESS"):
        write_compacted(versions, path, keys)
