"""Writing job outputs as versions: nothing is ever deleted or overwritten.

Every write goes to a new folder ``<path>/version=<id>``, where ids increase with time,
and readers take the newest version (``read_latest``).  A rerun therefore replaces a
job's output for every reader without removing the earlier files, and a failed write
leaves no visible partial version (Spark commits a folder only when the job succeeds).
Old versions can be removed by whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

from pyarrow import NativeFile, RecordBatch
from pyarrow.compute import run_end_encode
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetWriter
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import is_local_fs, local_path, ship_package

VERSION_DIR = re.compile(r"/version=([^/]+)/")


def new_version() -> str:
    """A unique version id that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_path(path: str, version: str | None = None) -> str:
    """The folder of one version of the table at ``path`` (a new one when no version is given)."""
    return f"{path.rstrip('/')}/version={version or new_version()}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                read_back: bool = True) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table at ``path``; return the rows written.

    Reading the written files back cuts the lineage: later steps start from storage,
    and a lost executor recomputes nothing before this point; ``read_back=False``
    returns ``df`` itself.  For one folder per value of a column with many values
    (a folder per class), see ``write_folders``.
    """
    spark = df.sparkSession
    target = version_path(path)
    if partition_by:
        # one writer per partition value, with adaptive execution splitting a hot value
        # over several tasks instead of one task per value or a file per task per value
        df = df.hint("rebalance", *partition_by)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if not read_back:
        return df
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def write_folders(df: DataFrame, path: str, folder_column: str) -> None:
    """Write ``df`` as a new version of the table at ``path``, with one folder per value of an integer column.

    The layout is that of ``partitionBy``.  Spark's own writer spends most of its time on opening and committing files
    when there are thousands of folders with few rows each; here the tasks write them, several times faster.
    The version becomes visible once all its files are complete.
    """
    ship_package(df.sparkSession)
    target = version_path(path)
    parent, _, name = target.rpartition("/")
    fresh = f"{parent}/.{name}"

    def write(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.snappy.parquet"
        for value, parts in groupby(_runs(batches, folder_column), itemgetter(0)):
            folder = f"{folder_column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            _, first = next(parts)
            with new_file(fresh, f"{folder}/{file_name}") as out, ParquetWriter(out, first.schema) as writer:
                writer.write_batch(first)
                for _, part in parts:
                    writer.write_batch(part)
        yield from ()

    # tasks split a hot value; each writes a file of its own to the value's folder
    dealt = df.hint("rebalance", folder_column).sortWithinPartitions(folder_column)
    dealt.mapInArrow(write, df.schema).count()
    file_writer(fresh)("_SUCCESS", b"")
    context = df.sparkSession.sparkContext
    source, destination = (context._jvm.org.apache.hadoop.fs.Path(p) for p in (fresh, target))
    if not source.getFileSystem(context._jsc.hadoopConfiguration()).rename(source, destination):
        raise OSError(f"cannot move {fresh} to {target}")


def _runs(batches: Iterator[RecordBatch], column: str) -> Iterator[tuple[int | None, RecordBatch]]:
    """(value, rows without ``column``) for each run of rows with an equal value in ``column``."""
    for batch in batches:
        runs = run_end_encode(batch.column(column))
        rows, start = batch.drop_columns([column]), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            yield value, rows.slice(start, end - start)
            start = end


def write_by_folder(df: DataFrame, path: str, folder_column: str) -> DataFrame:
    """Write ``df`` once as plain files and, from those, with one folder per value of ``folder_column``.

    The plain copy at ``<path>-rows`` is returned: listing and opening thousands of small files costs more
    than a second copy, and nothing that led to ``df`` runs again.
    """
    rows = write_table(df, f"{path.rstrip('/')}-rows")
    write_folders(rows, path, folder_column)
    return rows


def file_system(folder: str) -> tuple[FileSystem, str]:
    """The storage that ``folder`` lies on and its path there; an error when tasks cannot write to it."""
    return FileSystem.from_uri(local_path(folder) if is_local_fs(folder) else re.sub("^s3[an]:", "s3:", folder))


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """For use in tasks: a stream to one file, by its name below ``folder``.

    The file gets its name once it is complete, so a stopped task leaves no partial file and a retried one replaces its own.
    """
    store, root = file_system(folder)
    parent, _, base = f"{root}/{name}".rpartition("/")
    store.create_dir(parent, recursive=True)
    part = f"{parent}/.{base}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, f"{parent}/{base}")


def file_writer(folder: str) -> Callable[[str, bytes], None]:
    """For use in tasks: a function that writes one whole file, by its name below ``folder``."""

    def write(name: str, content: bytes) -> None:
        with new_file(folder, name) as out:
            out.write(content)

    return write


def put_in_place(names: DataFrame, folder: str, fresh: str) -> None:
    """Move the files that ``names`` lists in its first column from ``<folder>/<fresh>`` to ``folder``, by many tasks.

    Each replaces the file of its name in one step.  A retried task passes over what it has moved already.
    """

    def move(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                if store.get_file_info(f"{root}/{fresh}/{name}").is_file:
                    store.create_dir(f"{root}/{name}".rpartition("/")[0], recursive=True)
                    store.move(f"{root}/{fresh}/{name}", f"{root}/{name}")
            yield batch.slice(0, 0)

    names.mapInArrow(move, names.schema).count()


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version under ``path``, or None when there is none."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    versions = {m.group(1) for f in files for m in [VERSION_DIR.search(f)] if m}
    return max(versions) if versions else None


def read_latest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest version of the table at ``path`` (None when nothing was written there)."""
    version = latest_version(spark, path)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(path, version))


def read_newest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """Rows of every table under ``path`` (e.g. one per round), each key from its newest version."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    newest = F.max("version").over(Window.partitionBy(*keys))
    return rows.withColumn("__v", newest).filter(F.col("version") == F.col("__v")).drop("__v", "version")
