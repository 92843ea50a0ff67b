"""Merging shard results as they arrive (worker updates landing in ``sent_at`` order).

Only the lowest attempt of each (run_id, round, shard) counts, even when a re-sent
attempt arrives first, so a round's merge can change until all its results are in.
Each micro-batch appends the rows it received (partitioned by run and round) and
recomputes the mean delta of just the rounds it touched - a round holds at most
shards x chunks rows, so that work is bounded - appending the new merge as that
batch's version.  Readers take each round's newest version; received rows are
deduplicated by update_id, so replays are harmless and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import merge as M
from ..sources.tables import WORKER_UPDATES_SCHEMA
from .common import file_stream, run_to_end

MERGED_SCHEMA = ("run_id string, round int, tensor string, chunk int, n_shards int, values array<double>, "
                 "batch_id bigint")


def stream_round_merge(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Per (run_id, round, tensor, chunk): trained shards and their mean delta, kept current."""
    received = f"{out}/received"
    merged = f"{out}/merged"

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("run_id", "round").parquet(received)
        rounds = batch.select("run_id", "round").distinct()
        rows = spark.read.schema(WORKER_UPDATES_SCHEMA).parquet(received) \
            .join(F.broadcast(rounds), ["run_id", "round"], "left_semi")
        means = M.merge_mean(M.first_attempts(rows)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        means.write.mode("append").parquet(merged)

    run_to_end(file_stream(spark, source, WORKER_UPDATES_SCHEMA).writeStream.foreachBatch(update), checkpoint)
    keys = ["run_id", "round", "tensor", "chunk"]
    rows = spark.read.schema(MERGED_SCHEMA).parquet(merged)
    # each version holds a round's whole merge, so a round is read from its newest version
    newest = F.max("batch_id").over(Window.partitionBy("run_id", "round"))
    return (rows.withColumn("__newest", newest).filter(F.col("batch_id") == F.col("__newest"))
            .select(*keys, "n_shards", "values").dropDuplicates(keys))
