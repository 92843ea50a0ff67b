"""Ingesting index files as they land into the clean, class-partitioned index.

Two queries share the landing folder.  One appends rows without a class or id to the
quarantine.  The other keeps, per (landmark_id, id), the smallest trimmed URL in the
streaming state store and, each micro-batch, appends the pairs it touched to a plain
table.  Readers take the smallest URL per pair, so a pair seen again, or a micro-batch
replayed after a failure, adds no row.  No micro-batch reads the table it writes.

Once all landed files are read, the pairs are merged into a new version of the index,
partitioned by landmark_id.  So a class has one folder per run, not one more small file
for every micro-batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_url
from ..operators import curation as C
from ..sources.sinks import write_by_folder
from ..sources.tables import INDEX_SCHEMA
from .common import file_stream, run_to_end

PAIR_SCHEMA = "landmark_id bigint, id string, url string"


def read_clean_index(spark: SparkSession, table: str) -> DataFrame:
    """The clean index from the stored pairs: one row per pair, smallest URL."""
    try:
        rows = spark.read.schema(PAIR_SCHEMA).parquet(table)
    except Exception:
        return spark.createDataFrame([], PAIR_SCHEMA)
    return rows.groupBy("landmark_id", "id").agg(F.min("url").alias("url"))


def stream_index_ingest(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Merge newly landed index rows into ``<out>/index``; bad rows go to ``<out>/quarantine``."""
    table = f"{out}/pairs"
    raw = file_stream(spark, source, INDEX_SCHEMA)
    run_to_end(C.quarantine_index(raw).writeStream.format("parquet").outputMode("append"),
               f"{checkpoint}/quarantine", f"{out}/quarantine")
    pairs = (raw.filter(F.col("landmark_id").isNotNull() & F.col("id").isNotNull())
             .groupBy("landmark_id", "id").agg(F.min(clean_url("url")).alias("url")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table)

    run_to_end(pairs.writeStream.outputMode("update").foreachBatch(merge), f"{checkpoint}/index")
    return write_by_folder(read_clean_index(spark, table), f"{out}/index", "landmark_id")
