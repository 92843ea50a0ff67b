"""Reading the image index (a headed CSV of id, url, landmark_id) with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import INDEX_SCHEMA


def read_index(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The raw index: ``id string, url string, landmark_id bigint``, never inferred.

    CSV is read in permissive mode, so a malformed class value becomes null and the
    row is quarantined downstream rather than failing the job.
    """
    if fmt == "csv":
        return (spark.read.schema(INDEX_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
                .csv(path))
    if fmt == "parquet":
        return spark.read.schema(INDEX_SCHEMA).parquet(path)
    raise ValueError(f"unsupported index format {fmt!r}")
