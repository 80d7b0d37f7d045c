"""Readers for the input tables, always under their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardlake.schemas import TABLE_SCHEMAS
from cardlake.session import new_run_dir
from cardlake.sources.files import remove_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that ``store`` made inside the present ``working_tables`` block.
_working: ContextVar[list[str] | None] = ContextVar("working", default=None)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Tables stored inside the block are removed when it ends, but for lasting ones."""
    made: list[str] = []
    token = _working.set(made)
    try:
        yield
    finally:
        _working.reset(token)
        for folder in made:
            remove_folder(spark, folder)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables use their declared schema,
    so a file with drifted types fails loudly instead of being reinterpreted."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def store(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    What follows reads the files, so the work that made the rows is done once, also
    when an executor is lost. Shuffle files of that work are no longer needed then, and
    Spark removes them at once instead of when it next collects garbage. A ``lasting``
    table outlives the ``working_tables`` block that it is stored in.
    """
    path = new_run_dir(df.sparkSession, name)
    made = _working.get()
    if made is not None and not lasting:
        made.append(path)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
