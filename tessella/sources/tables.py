"""Declared schemas of the workload's tables and a reader that applies them.

Every scan goes through ``read_table`` so the schema is stated rather than
inferred, and so Catalyst can prune columns and push filters into the Parquet
reader (the scans show ``ReadSchema`` / ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INDEX_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("landmark_id", T.LongType()),
])

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

IMAGE_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

FEATURE_ROWS_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("values", T.ArrayType(T.FloatType())),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
])

LABEL_ROWS_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("one_hot", T.ArrayType(T.FloatType())),
])

MODEL_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("tensor", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("trainable", T.BooleanType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.FloatType())),
])

WORKER_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("acc", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.FloatType())),
    T.StructField("sent_at", T.TimestampType()),
])

RESPONSES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("http_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

EXTRACTOR_SCHEMA = T.StructType([
    T.StructField("tensor", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "image_index": INDEX_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "image_files": IMAGE_FILES_SCHEMA,
    "feature_rows": FEATURE_ROWS_SCHEMA,
    "label_rows": LABEL_ROWS_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "web_index": INDEX_SCHEMA,
    "web_responses": RESPONSES_SCHEMA,
    "extractor_layers": EXTRACTOR_SCHEMA,
    "worker_updates": WORKER_UPDATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))
