"""Streaming jobs over the download attempt log as it lands (in ``logged_at`` order).

* ``ingest_fetch_log``        - append-only table partitioned by attempt day; repeated
                                deliveries are dropped on reading, however late they come.
* ``stream_fetch_outcomes``   - per-image current outcome, upserted each micro-batch.
* ``stream_class_fill``       - per-class attempted / usable counts, recomputed for the
                                classes a micro-batch touched.
* ``stream_host_failures_hourly`` - hourly event-time windows per host, emitted once final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import clean_url, is_image_type, is_ok, status_norm, url_host, utc_date
from ..operators import curation as C
from ..sources.sinks import write_table
from ..sources.tables import FETCH_LOG_SCHEMA
from .common import file_stream, latest_versions, run_to_end, write_version

INGESTED_SCHEMA = T.StructType(list(FETCH_LOG_SCHEMA.fields) + [T.StructField("day", T.DateType())])


def ingest_fetch_log(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Append every delivery, status trimmed and lower-cased, partitioned by UTC attempt day; return each attempt once.

    Repeated deliveries are exact copies, so they lie in the same day and any one of them will do.
    """
    stream = file_stream(spark, source, FETCH_LOG_SCHEMA)
    clean = (stream.withColumn("status", status_norm("status"))
             .withColumn("day", utc_date("attempted_at")))
    run_to_end(clean.writeStream.format("parquet").partitionBy("day").outputMode("append"), checkpoint, out)
    return spark.read.schema(INGESTED_SCHEMA).parquet(out).select(
        *[f.name for f in INGESTED_SCHEMA.fields]).dropDuplicates(["day", "attempt_id"])


OUTCOME_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("last_attempted_at", T.TimestampType()),
    T.StructField("ever_ok", T.BooleanType()),
    T.StructField("usable", T.BooleanType()),
])


def image_state(stream: DataFrame) -> DataFrame:
    """Per-image streaming aggregate that repeated deliveries cannot change.

    The set of attempt ids, the latest attempt by (attempted_at, attempt_id) and
    "any ok" are all idempotent, so no separate dedupe operator is needed; a late row
    that is the latest attempt replaces the outcome whenever it arrives.
    """
    last = F.max(F.struct("attempted_at", "attempt_id", "status", "content_type")).alias("__last")
    agg = stream.groupBy("image_id").agg(F.collect_set("attempt_id").alias("__ids"), last,
                                         F.max(is_ok("status")).alias("ever_ok"))
    lc = F.col("__last")
    return agg.select("image_id", F.size("__ids").cast("long").alias("attempts"),
                      status_norm(lc["status"]).alias("status"), lc["attempted_at"].alias("last_attempted_at"),
                      "ever_ok", (is_ok(lc["status"]) & is_image_type(lc["content_type"])).alias("usable"))


def stream_fetch_outcomes(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Keep each image's current download outcome up to date; returns the final table."""
    state = image_state(file_stream(spark, source, FETCH_LOG_SCHEMA))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out, batch_id)

    run_to_end(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return latest_versions(spark, out, ["image_id"], OUTCOME_SCHEMA)


FILL_SCHEMA = T.StructType([
    T.StructField("landmark_id", T.LongType()),
    T.StructField("attempted", T.LongType()),
    T.StructField("usable", T.LongType()),
])


def stream_class_fill(spark: SparkSession, source: str, index: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per class of the index: distinct ids attempted and distinct ids usable now, as attempts stream in.

    Each micro-batch upserts the outcomes of the images it touched, then recomputes
    the counts of only the classes those images belong to.
    """
    clean = write_table(C.clean_index(index).select("landmark_id", "id"), f"{out}/index")
    images = f"{out}/images"
    classes = f"{out}/classes"
    # repeated deliveries cannot change the latest attempt, so the attempts need not be kept
    state = (file_stream(spark, source, FETCH_LOG_SCHEMA).groupBy("image_id")
             .agg(F.max(F.struct("attempted_at", "attempt_id", "status", "content_type")).alias("last"))
             .select("image_id", (is_ok("last.status") & is_image_type("last.content_type")).alias("usable")))

    def update(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, images, batch_id)
        touched = clean.join(batch.select(F.col("image_id").alias("id")), "id", "left_semi") \
            .select("landmark_id").distinct()
        current = latest_versions(spark, images, ["image_id"], batch.schema)
        rows = (clean.join(touched, "landmark_id", "left_semi")
                .join(current.withColumnRenamed("image_id", "id"), "id"))
        counts = rows.groupBy("landmark_id").agg(F.count(F.lit(1)).alias("attempted"),
                                                 F.sum(F.col("usable").cast("long")).alias("usable"))
        write_version(counts, classes, batch_id)

    run_to_end(state.writeStream.outputMode("update").foreachBatch(update), checkpoint)
    return latest_versions(spark, classes, ["landmark_id"], FILL_SCHEMA)


def stream_host_failures_hourly(spark: SparkSession, source: str, out: str, checkpoint: str,
                                max_lateness_minutes: int = 60) -> DataFrame:
    """Attempts and failures per host in tumbling UTC hours of attempt time, emitted once final.

    A row counts when it reached the log at most ``max_lateness_minutes`` after its
    attempt.  The watermark trails the newest attempt time by the same bound, so no
    counted row is ever behind it, state for closed hours is dropped, and each hour is
    written exactly once (append mode).
    """
    delay = f"{max_lateness_minutes} minutes"
    stream = file_stream(spark, source, FETCH_LOG_SCHEMA)
    late = F.unix_micros("logged_at") - F.unix_micros("attempted_at")
    rows = (stream.withWatermark("attempted_at", delay)
            .dropDuplicatesWithinWatermark(["attempt_id"])
            .filter(clean_url("url").isNotNull())
            .filter(late <= F.lit(max_lateness_minutes * 60 * 1_000_000)))
    windows = (rows.groupBy(F.window("attempted_at", "1 hour").alias("w"), url_host("url").alias("host"))
               .agg(F.count(F.lit(1)).alias("attempts"), F.sum((~is_ok("status")).cast("long")).alias("failures")))
    result = windows.select("host", F.col("w.start").alias("window_start"), "attempts", "failures")
    run_to_end(result.writeStream.format("parquet").outputMode("append"), checkpoint, out)
    schema = "host string, window_start timestamp, attempts bigint, failures bigint"
    return spark.read.schema(schema).parquet(out)
