"""Download outcomes replayed from the attempt log.

The log is append-only and arrives out of order: a row may be delivered twice
(exact copies share ``attempt_id``) and may arrive days late.  The current outcome of
an image is its latest attempt by event time (``attempted_at``, ties by the larger
``attempt_id``), found with a ``max(struct(...))`` aggregation - partial aggregation
on each task, no sort and no per-image window, so arrival order never matters and a
heavily retried image does not become a hot sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_url, is_image_type, is_ok, status_norm, url_host


def dedupe_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id (repeated deliveries are exact copies)."""
    return log.dropDuplicates(["attempt_id"])


def _latest_struct() -> F.Column:
    return F.max(F.struct(
        F.col("attempted_at"), F.col("attempt_id"), F.col("status"), F.col("content_type"),
        F.col("url"))).alias("__last")


def fetch_outcomes(log: DataFrame) -> DataFrame:
    """One row per image_id: attempts, latest status, last_attempted_at, ever_ok, usable."""
    agg = (log.groupBy("image_id")
           .agg(F.count_distinct("attempt_id").alias("attempts"),
                _latest_struct(),
                F.max(is_ok("status")).alias("ever_ok")))
    last = F.col("__last")
    return agg.select(
        "image_id",
        F.col("attempts").cast("bigint").alias("attempts"),
        status_norm(last["status"]).alias("status"),
        last["attempted_at"].alias("last_attempted_at"),
        F.col("ever_ok"),
        (is_ok(last["status"]) & is_image_type(last["content_type"])).alias("usable"),
    )


def usable_images(log: DataFrame) -> DataFrame:
    """image_id, usable: whether the latest attempt gave an image."""
    last = F.col("__last")
    return (log.groupBy("image_id").agg(_latest_struct())
            .select("image_id", (is_ok(last["status"]) & is_image_type(last["content_type"])).alias("usable")))


def with_usable(candidates: DataFrame, log: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``usable`` to candidate rows; ids never attempted are not usable."""
    u = usable_images(log).withColumnRenamed("image_id", id_col)
    return (candidates.join(u, id_col, "left")
            .withColumn("usable", F.coalesce(F.col("usable"), F.lit(False))))


def fetch_success_by_host(log: DataFrame) -> DataFrame:
    """Per host of each image's latest attempt: images, usable, attempts, ok_attempts, success_rate."""
    rows = dedupe_attempts(log).filter(clean_url("url").isNotNull()).withColumn("host", url_host("url"))
    per_host = rows.groupBy("host").agg(F.count(F.lit(1)).alias("attempts"),
                                        F.sum(is_ok("status").cast("long")).alias("ok_attempts"))
    last = F.col("__last")
    per_image = (rows.groupBy("image_id")
                 .agg(F.max(F.struct("attempted_at", "attempt_id", "status", "content_type", "host")).alias("__last"))
                 .select(last["host"].alias("host"),
                         (is_ok(last["status"]) & is_image_type(last["content_type"])).alias("usable")))
    images = per_image.groupBy("host").agg(F.count(F.lit(1)).alias("images"),
                                           F.sum(F.col("usable").cast("long")).alias("usable"))
    return (images.join(per_host, "host", "full")
            .select("host",
                    F.coalesce("images", F.lit(0)).cast("bigint").alias("images"),
                    F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.coalesce("ok_attempts", F.lit(0)).cast("bigint").alias("ok_attempts"))
            .withColumn("success_rate", F.try_divide(F.col("usable").cast("double"), F.col("images"))))


def fetch_retry_summary(log: DataFrame) -> DataFrame:
    """Images by attempt count k, with how many end ok, recovered and regressed."""
    d = dedupe_attempts(log).withColumn("__ok", is_ok("status"))
    order = F.struct("attempted_at", "attempt_id", "__ok")
    per_image = d.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.min(order).alias("__first"),
        F.max(order).alias("__last"),
        F.max("__ok").alias("__any_ok"),
        F.sum(F.col("__ok").cast("int")).alias("__n_ok"),
    )
    first_ok = F.col("__first")["__ok"]
    last_ok = F.col("__last")["__ok"]
    earlier_ok = (F.col("__n_ok") - last_ok.cast("int")) > 0
    return (per_image.groupBy(F.col("k").cast("int").alias("k"))
            .agg(F.count(F.lit(1)).alias("images"),
                 F.sum(last_ok.cast("long")).alias("ok_last"),
                 F.sum((~first_ok & last_ok).cast("long")).alias("recovered"),
                 F.sum((earlier_ok & ~last_ok).cast("long")).alias("regressed")))
