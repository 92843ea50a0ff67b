"""Shared pieces of the streaming jobs.

Sources are folders where Parquet files land; each job reads them with a declared
schema and ``maxFilesPerTrigger`` so files are taken in arrival order.  Every query has
a checkpoint folder, so a restart resumes exactly where the last committed micro-batch
ended.  Upserted tables are written as versions: micro-batch ``b`` appends its rows to
``<table>/batch_id=b``, and readers take the newest version of each key.  A batch
replayed after a failure appends the same rows again, which readers collapse, so
replays never duplicate or lose rows and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import is_missing


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``source``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def run_to_end(writer, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_version(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Append one micro-batch's rows as version ``batch_id`` of ``table`` (idempotent for readers)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def latest_versions(spark: SparkSession, table: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest version of every key in a versioned table."""
    try:
        rows = spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])) \
            .parquet(table)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return (rows.withColumn("__newest", newest).filter(F.col("batch_id") == F.col("__newest"))
            .select(*[f.name for f in schema.fields]).distinct())
