"""Document dumps: bulk JSON-lines export of a table and typed import back.

Export writes one JSON object per row (null fields omitted, timestamps as ISO-8601 UTC
with microseconds, 64-bit ids as exact integers). Import reads dump files with a declared
schema; lines that do not parse are kept apart as rejects instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.functions.render import ISO_MICROS

CORRUPT = "_corrupt_record"


def export_documents(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write every row of ``df`` as a document; the folder must not exist yet."""
    df.write.mode("errorifexists").format(fmt).option("timestampFormat", ISO_MICROS) \
        .option("timeZone", "UTC").option("ignoreNullFields", "true").save(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Dump lines parsed with ``schema``; ``_corrupt_record`` holds a line that does not fit it.

    Lines are read as text and parsed with ``from_json``, so a query that needs only the
    reject marker (a count, say) still parses every line.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "timestampFormat": ISO_MICROS, "timeZone": "UTC"}
    return spark.read.text(path).where(F.trim(F.col("value")) != "") \
        .select(F.from_json(F.col("value"), with_corrupt, options).alias("d")).select("d.*")


def import_dump(spark: SparkSession, path: str, schema: T.StructType, rejects_path: str | None = None) -> DataFrame:
    """The parsed rows of a dump; unparsable lines are written to ``rejects_path`` if given."""
    docs = read_documents(spark, path, schema)
    if rejects_path:
        docs.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")) \
            .write.mode("errorifexists").parquet(rejects_path)
    return docs.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
