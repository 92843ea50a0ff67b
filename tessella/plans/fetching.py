"""Jobs over the download attempt log: current outcomes, host success, retries, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean_url, is_ok, status_norm, trimmed, url_host, utc_date
from ..operators import curation as C
from ..operators import fetches as FX
from ..sources.tables import read_table
from .curation import CLEAN_INDEX_CTE, ELIGIBLE_CTE, MIN_COUNT

STATUS_SQL = r"lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))"
OK_SQL = f"coalesce({STATUS_SQL} = 'ok', false)"
IMAGE_TYPE_SQL = "coalesce(lower(content_type) like 'image/%', false)"
HOST_OF_URL_SQL = r"lower(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'), '://([^/?]*)', 1))"
DEDUPED_LOG_CTE = "dlog as (select distinct * from fetch_log)"
LATEST_CTE = ("latest as (select * from (select *, row_number() over (partition by image_id "
              "order by attempted_at desc, attempt_id desc) as __rn from dlog) where __rn = 1)")
USABLE_CTE = f"usable_ids as (select image_id, {OK_SQL} and {IMAGE_TYPE_SQL} as usable from latest)"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


# --- fetch_outcomes --------------------------------------------------------------------
def fetch_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current outcome per image: attempts, latest status, ever ok, usable."""
    return FX.fetch_outcomes(_log(spark, data_dir))


FETCH_OUTCOMES_SQL = (
    f"with {DEDUPED_LOG_CTE}, {LATEST_CTE}, "
    f"agg as (select image_id, count(distinct attempt_id) as attempts, bool_or({OK_SQL}) as ever_ok "
    "from dlog group by image_id) "
    f"select a.image_id, a.attempts, {STATUS_SQL} as status, l.attempted_at as last_attempted_at, "
    f"a.ever_ok, {OK_SQL} and {IMAGE_TYPE_SQL} as usable from agg a join latest l using (image_id)")


# --- fetch_success_by_host ----------------------------------------------------------------
def fetch_success_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts ranked by download success: images, usable now, attempts, ok attempts."""
    return FX.fetch_success_by_host(_log(spark, data_dir))


FETCH_SUCCESS_BY_HOST_SQL = (
    "with dlog as (select distinct * from fetch_log "
    r"where url is not null and regexp_replace(url, '^\s+|\s+$', '', 'g') <> ''), "
    f"{LATEST_CTE}, "
    f"img as (select {HOST_OF_URL_SQL} as host, count(*) as images, "
    f"count(*) filter (where {OK_SQL} and {IMAGE_TYPE_SQL}) as usable from latest group by 1), "
    f"att as (select {HOST_OF_URL_SQL} as host, count(*) as attempts, "
    f"count(*) filter (where {OK_SQL}) as ok_attempts from dlog group by 1) "
    "select host, coalesce(images, 0) as images, coalesce(usable, 0) as usable, "
    "coalesce(attempts, 0) as attempts, coalesce(ok_attempts, 0) as ok_attempts, "
    "cast(usable as double) / images as success_rate from img full join att using (host)")


# --- fetch_retry_summary ----------------------------------------------------------------
def fetch_retry_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images by attempt count, with how many end ok, recovered and regressed."""
    return FX.fetch_retry_summary(_log(spark, data_dir))


FETCH_RETRY_SUMMARY_SQL = (
    f"with {DEDUPED_LOG_CTE}, "
    f"o as (select image_id, {OK_SQL} as ok, row_number() over (partition by image_id order by "
    "attempted_at, attempt_id) as r, count(*) over (partition by image_id) as k from dlog), "
    "per as (select image_id, max(k) as k, bool_or(ok and r = 1) as first_ok, bool_or(ok and r = k) as last_ok, "
    "bool_or(ok and r < k) as earlier_ok from o group by image_id) "
    "select cast(k as integer) as k, count(*) as images, count(*) filter (where last_ok) as ok_last, "
    "count(*) filter (where not first_ok and last_ok) as recovered, "
    "count(*) filter (where earlier_ok and not last_ok) as regressed from per group by k")


# --- class_usable_supply --------------------------------------------------------------------
def class_usable_supply_job(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Per eligible class: ids, ids attempted, ids usable now, and whether 30 or 50 can be filled."""
    clean = C.clean_index(read_table(spark, data_dir, "image_index"))
    eligible = C.eligible_classes(clean, min_count)
    log = _log(spark, data_dir)
    attempted = FX.usable_images(log)
    rows = (C.rows_of_classes(clean, eligible).join(attempted.withColumnRenamed("image_id", "id"), "id", "left"))
    per = rows.groupBy("landmark_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count("usable").alias("attempted"),
        F.sum(F.coalesce(F.col("usable"), F.lit(False)).cast("long")).alias("usable"))
    return per.select("landmark_id", F.col("n_ids").cast("bigint"), F.col("attempted").cast("bigint"),
                      F.col("usable").cast("bigint"), (F.col("usable") >= 30).alias("fills_30"),
                      (F.col("usable") >= 50).alias("fills_50"))


CLASS_USABLE_SUPPLY_SQL = (
    f"with {CLEAN_INDEX_CTE}, {ELIGIBLE_CTE}, {DEDUPED_LOG_CTE}, {LATEST_CTE}, {USABLE_CTE}, "
    "per as (select c.landmark_id, count(*) as n_ids, count(u.image_id) as attempted, "
    "count(*) filter (where u.usable) as usable from clean c join eligible e using (landmark_id) "
    "left join usable_ids u on u.image_id = c.id group by c.landmark_id) "
    "select landmark_id, n_ids, attempted, usable, usable >= 30 as fills_30, usable >= 50 as fills_50 from per")


# --- approximate statistics -------------------------------------------------------------------
def approx_class_counts_job(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                            exact_below: int = 200) -> DataFrame:
    """Estimated distinct ids per class with HyperLogLog++; small classes are counted exactly.

    Classes whose estimate is under ``exact_below`` get an exact distinct count from
    their rows only (a semi join with the small-class list), so the exact pass never
    touches the large classes that make up most of the index.
    """
    rows = read_table(spark, data_dir, "image_index").select("landmark_id", "id") \
        .filter(F.col("landmark_id").isNotNull())
    est = rows.groupBy("landmark_id").agg(F.approx_count_distinct("id", rsd).alias("est"))
    small = est.filter(F.col("est") < exact_below).select("landmark_id")
    exact = (rows.join(small, "landmark_id", "left_semi").groupBy("landmark_id")
             .agg(F.count_distinct("id").alias("exact")))
    return (est.join(exact, "landmark_id", "left")
            .select("landmark_id", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("est_ids")))


def approx_fetch_size_quantiles_job(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of downloaded bytes per host (Greenwald-Khanna sketch)."""
    log = FX.dedupe_attempts(_log(spark, data_dir))
    ok = log.filter(is_ok("status") & F.col("n_bytes").isNotNull()).withColumn("host", url_host("url"))
    q = F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], accuracy)
    return (ok.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("host", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def approx_distinct_urls_by_host_job(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct trimmed URLs per host in the index."""
    index = read_table(spark, data_dir, "image_index").select("url")
    rows = index.filter(clean_url("url").isNotNull())
    return (rows.groupBy(url_host("url").alias("host"))
            .agg(F.approx_count_distinct(trimmed("url"), rsd).cast("double").alias("est_urls")))


# --- fetch_status_by_day --------------------------------------------------------------------------
def fetch_status_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily download monitoring: per UTC attempt day and normalised status, attempts, images and bytes.

    Repeated deliveries count once; status is trimmed and lower-cased.
    """
    log = FX.dedupe_attempts(_log(spark, data_dir))
    return (log.groupBy(utc_date("attempted_at").alias("day"), status_norm("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("image_id").alias("images"),
                 F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("bytes")))


FETCH_STATUS_BY_DAY_SQL = (
    f"with {DEDUPED_LOG_CTE} select cast(timezone('UTC', attempted_at) as date) as day, {STATUS_SQL} as status, "
    "count(*) as attempts, count(distinct image_id) as images, cast(coalesce(sum(n_bytes), 0) as bigint) as bytes "
    "from dlog group by 1, 2")
