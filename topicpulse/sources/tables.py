"""Scans of the engine's tables, in batch and as streams.

A table is a Parquet dataset named ``<name>.parquet`` inside a tables folder. Reads use
the declared schema, so types never drift with the files, and Catalyst prunes columns
(nested fields too) and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    schema = schema or schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """A table's path as a pattern, which streams list whether the table is one file or a folder of parts."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as an append-only stream: files landing in the folder become micro-batches."""
    schema = schema or schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(tables_dir, name))


def stream_backlog(spark: SparkSession, tables_dir: str, name: str, batches: int) -> DataFrame:
    """The same stream, with the files that have landed so far dealt to at most ``batches`` micro-batches.

    However many files there are, the fixed cost of a micro-batch is paid that often only. Rows are spread
    over all cores first, as a file is often read by a single task.
    """
    landed = len(read_table(spark, tables_dir, name).inputFiles())
    rows = stream_table(spark, tables_dir, name, max_files_per_trigger=max(1, -(-landed // batches)))
    return rows.repartition(spark.sparkContext.defaultParallelism, *rows.columns)


def stream_folder(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over every file of a landing folder."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


class Tables:
    """Lazy handles on the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
