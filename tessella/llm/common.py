"""Helpers the corpus operators share: landing intermediate tables and bounding Python batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import session_settings, ship_package, work_path

#: while a table is landed: small Arrow batches, so that long texts fit a Python worker, and
#: shuffle files that go as soon as the table is written
LANDING = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def fresh_folder(spark: SparkSession, name: str) -> str:
    """An unused path under the shared work folder."""
    return work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex[:12]}")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with this package importable in the tasks."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and return it as read back.

    Cuts the lineage: a lost executor costs at most the pass that is running.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    with session_settings(spark, LANDING):
        df.write.parquet(path)
    landed = spark.read.schema(df.schema).parquet(path)
    _folders[landed] = path
    return landed


#: folders that ``land`` made in this process, by the table it returned
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*landed: DataFrame) -> None:
    """Delete the files of tables that ``land`` returned, once nothing will read them again."""
    for df in landed:
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables, as it lies in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_key(doc_id: Column | str, text: Column | str) -> Column:
    """A 64-bit key of a document's row; only rows equal in id and text share it.  A null text counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.xxhash64(doc_id, F.coalesce(text, F.lit("")))
