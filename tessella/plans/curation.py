"""Jobs over the image index: profiling, eligibility and the seeded train selection.

Each job takes ``(spark, data_dir)``, reads ``image_index`` from that folder with its
declared schema and returns a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables registered as views by name; tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (DEFAULT_SEED, clean_url, duck_seeded_hash, duck_uniform_int,
                                 trimmed, url_host)
from ..operators import curation as C
from ..session import job_path
from ..sources.index import read_index
from ..sources.sinks import write_by_folder, write_table
from ..sources.tables import read_table

MIN_COUNT = 50
TRAIN_CLASSES = 1066
TRAIN_LO, TRAIN_HI = 30, 50

# --- SQL building blocks (DuckDB) -------------------------------------------------
TRIM_SQL = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
CLEAN_URL_SQL = "nullif(" + TRIM_SQL + ", '')"
HOST_SQL = "lower(regexp_extract(" + TRIM_SQL + r", '://([^/?]*)', 1))"

CLEAN_INDEX_CTE = (
    "clean as (select landmark_id, id, min(" + CLEAN_URL_SQL.format(c="url") + ") as url "
    "from image_index where landmark_id is not null and id is not null group by landmark_id, id)")
ELIGIBLE_CTE = ("eligible as (select landmark_id, count(*) as n_ids from clean group by landmark_id "
                f"having count(*) >= {MIN_COUNT})")
QUOTA_CTE = ("quotas as (select landmark_id, n_ids, "
             f"{duck_uniform_int('quota', 'landmark_id', TRAIN_LO, TRAIN_HI)} as quota from eligible)")
ROW_HASH = duck_seeded_hash("row", "id")


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_index")


def eligible_with_quota(clean: DataFrame, min_count: int = MIN_COUNT, lo: int = TRAIN_LO,
                        hi: int = TRAIN_HI, seed: int = DEFAULT_SEED) -> DataFrame:
    """Eligible classes with n_ids and their seeded quota."""
    return C.class_quota(C.eligible_classes(clean, min_count), lo, hi, seed)


# --- class_counts -------------------------------------------------------------------
def class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids and listed rows of every class."""
    return C.class_counts(_index(spark, data_dir))


CLASS_COUNTS_SQL = """
select landmark_id, count(distinct id) as n_ids, count(*) as n_rows
from image_index where landmark_id is not null group by landmark_id
"""


# --- eligible_classes ------------------------------------------------------------------
def eligible_classes_job(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Classes a train selection may draw from: at least ``min_count`` distinct ids."""
    return C.eligible_classes(C.clean_index(_index(spark, data_dir)), min_count)


ELIGIBLE_CLASSES_SQL = f"with {CLEAN_INDEX_CTE}, {ELIGIBLE_CTE} select landmark_id, n_ids from eligible"


# --- sample_classes ------------------------------------------------------------------
def sample_classes_job(spark: SparkSession, data_dir: str, k: int = TRAIN_CLASSES,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """k eligible classes drawn uniformly without replacement, reproducible by seed."""
    clean = C.clean_index(_index(spark, data_dir))
    return C.sample_classes(C.eligible_classes(clean), k, seed)


SAMPLE_CLASSES_SQL = (
    f"with {CLEAN_INDEX_CTE}, {ELIGIBLE_CTE} select landmark_id, n_ids from eligible "
    f"order by {duck_seeded_hash('class', 'landmark_id')}, landmark_id limit {TRAIN_CLASSES}")


# --- class_quota -----------------------------------------------------------------------
def class_quota_job(spark: SparkSession, data_dir: str, lo: int = TRAIN_LO, hi: int = TRAIN_HI,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Every eligible class's image quota, uniform on lo..hi and fixed by (seed, class)."""
    clean = C.clean_index(_index(spark, data_dir))
    return eligible_with_quota(clean, lo=lo, hi=hi, seed=seed).select("landmark_id", "quota")


CLASS_QUOTA_SQL = f"with {CLEAN_INDEX_CTE}, {ELIGIBLE_CTE}, {QUOTA_CTE} select landmark_id, quota from quotas"


# --- rows_of_classes ------------------------------------------------------------------
def rows_of_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean index rows of the eligible classes."""
    clean = C.clean_index(_index(spark, data_dir))
    return C.rows_of_classes(clean, C.eligible_classes(clean)).select("landmark_id", "id", "url")


ROWS_OF_CLASSES_SQL = (f"with {CLEAN_INDEX_CTE}, {ELIGIBLE_CTE} select landmark_id, id, url from clean "
                       "where landmark_id in (select landmark_id from eligible)")


# --- sample_per_class ------------------------------------------------------------------
def sample_per_class_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each eligible class's quota of distinct ids, drawn without replacement; draw is 1..quota."""
    clean = C.clean_index(_index(spark, data_dir))
    quotas = eligible_with_quota(clean, seed=seed)
    return C.sample_per_class(clean, quotas, TRAIN_HI, seed).select("landmark_id", "id", "quota", "draw")


SAMPLE_PER_CLASS_SQL = (
    f"with {CLEAN_INDEX_CTE}, {ELIGIBLE_CTE}, {QUOTA_CTE}, "
    "ranked as (select c.landmark_id, c.id, q.quota, cast(row_number() over "
    f"(partition by c.landmark_id order by {ROW_HASH}, c.id) as integer) as draw "
    "from clean c join quotas q using (landmark_id)) "
    "select landmark_id, id, quota, draw from ranked where draw <= quota")


# --- backup_pool -----------------------------------------------------------------------
def backup_pool_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ids of each eligible class not drawn as picks, in the order they would replace failures."""
    clean = C.clean_index(_index(spark, data_dir))
    quotas = eligible_with_quota(clean, seed=seed)
    return C.backup_pool(clean, quotas, seed)


BACKUP_POOL_SQL = (
    f"with {CLEAN_INDEX_CTE}, {ELIGIBLE_CTE}, {QUOTA_CTE}, "
    "ranked as (select c.landmark_id, c.id, q.quota, row_number() over "
    f"(partition by c.landmark_id order by {ROW_HASH}, c.id) as rn "
    "from clean c join quotas q using (landmark_id)) "
    "select landmark_id, id, cast(rn - quota as integer) as position from ranked where rn > quota")


# --- build_train_selection -----------------------------------------------------------
def train_selection(clean: DataFrame, min_count: int = MIN_COUNT, k: int = TRAIN_CLASSES,
                    lo: int = TRAIN_LO, hi: int = TRAIN_HI, seed: int = DEFAULT_SEED) -> DataFrame:
    """Chosen classes with their quota: k eligible classes drawn by seed."""
    chosen = C.sample_classes(C.eligible_classes(clean, min_count), k, seed)
    return C.class_quota(chosen, lo, hi, seed)


def build_train_selection_job(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT,
                              k: int = TRAIN_CLASSES, lo: int = TRAIN_LO, hi: int = TRAIN_HI,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """The class-balanced train selection: k random eligible classes, quota random ids each."""
    clean = C.clean_index(_index(spark, data_dir))
    quotas = train_selection(clean, min_count, k, lo, hi, seed)
    return C.sample_per_class(clean, quotas, hi, seed).select("landmark_id", "id", "url", "quota")


BUILD_TRAIN_SELECTION_SQL = (
    f"with {CLEAN_INDEX_CTE}, {ELIGIBLE_CTE}, "
    f"chosen as (select landmark_id from eligible order by {duck_seeded_hash('class', 'landmark_id')}, "
    f"landmark_id limit {TRAIN_CLASSES}), "
    f"quotas as (select landmark_id, {duck_uniform_int('quota', 'landmark_id', TRAIN_LO, TRAIN_HI)} as quota "
    "from chosen), "
    "ranked as (select c.landmark_id, c.id, c.url, q.quota, row_number() over "
    f"(partition by c.landmark_id order by {ROW_HASH}, c.id) as rn "
    "from clean c join quotas q using (landmark_id)) "
    "select landmark_id, id, url, quota from ranked where rn <= quota")


# --- image_target_paths ----------------------------------------------------------------
def image_target_paths_job(spark: SparkSession, data_dir: str,
                           root: str = "/data/landmarks/train") -> DataFrame:
    """Destination path of every clean index row in the class-folder layout."""
    return C.target_paths(C.clean_index(_index(spark, data_dir)), root)


IMAGE_TARGET_PATHS_SQL = (
    f"with {CLEAN_INDEX_CTE} select landmark_id, id, "
    "'/data/landmarks/train/' || cast(landmark_id as varchar) || '/' || id || '.jpg' as target from clean")


# --- conflicting_labels ----------------------------------------------------------------
def conflicting_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids the index lists under more than one class."""
    return C.conflicting_labels(_index(spark, data_dir))


CONFLICTING_LABELS_SQL = """
select id, list_sort(list(distinct landmark_id)) as classes,
       cast(count(distinct landmark_id) as integer) as n_classes
from image_index where landmark_id is not null group by id having count(distinct landmark_id) >= 2
"""


# --- index_quality_report ----------------------------------------------------------------
def index_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class (null class included): rows, distinct ids, repeats, URL problems, shared ids."""
    index = _index(spark, data_dir)
    t = trimmed("url")
    per_pair = index.groupBy("landmark_id", "id", "url").agg(F.count(F.lit(1)).alias("n"))
    stats = per_pair.groupBy("landmark_id").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("url").isNull(), F.col("n")).otherwise(0)).alias("null_urls"),
        F.sum(F.when(t == "", F.col("n")).otherwise(0)).alias("empty_urls"),
        F.sum(F.when((t != "") & (F.col("url") != t), F.col("n")).otherwise(0)).alias("padded_urls"),
    )
    pairs = index.select("landmark_id", "id").distinct()
    n_classes = (pairs.filter(F.col("landmark_id").isNotNull()).groupBy("id")
                 .agg(F.count(F.lit(1)).alias("__ncls")))
    shared = (pairs.join(n_classes, "id", "left")
              .withColumn("__others", F.coalesce("__ncls", F.lit(0))
                          - F.col("landmark_id").isNotNull().cast("long"))
              .groupBy("landmark_id")
              .agg(F.sum((F.col("__others") >= 1).cast("long")).alias("shared_ids")))
    return (stats.join(shared, stats["landmark_id"].eqNullSafe(shared["landmark_id"]), "left")
            .select(stats["landmark_id"],
                    *[F.col(c).cast("bigint").alias(c) for c in
                      ("rows", "distinct_ids", "repeated_rows", "null_urls", "empty_urls", "padded_urls")],
                    F.coalesce(shared["shared_ids"], F.lit(0)).cast("bigint").alias("shared_ids")))


INDEX_QUALITY_REPORT_SQL = r"""
with pairs as (select distinct landmark_id, id from image_index),
ncls as (select id, count(*) as ncls from pairs where landmark_id is not null group by id),
shared as (select p.landmark_id,
                  sum(case when coalesce(n.ncls, 0) - (case when p.landmark_id is null then 0 else 1 end) >= 1
                      then 1 else 0 end) as shared_ids
           from pairs p left join ncls n using (id) group by p.landmark_id),
stats as (select landmark_id, count(*) as rows, count(distinct id) as distinct_ids,
                 count(*) - count(distinct (id, url)) as repeated_rows,
                 count(*) filter (where url is null) as null_urls,
                 count(*) filter (where regexp_replace(url, '^\s+|\s+$', '', 'g') = '') as empty_urls,
                 count(*) filter (where regexp_replace(url, '^\s+|\s+$', '', 'g') <> ''
                                    and url <> regexp_replace(url, '^\s+|\s+$', '', 'g')) as padded_urls
          from image_index group by landmark_id)
select s.landmark_id, s.rows, s.distinct_ids, s.repeated_rows, s.null_urls, s.empty_urls, s.padded_urls,
       cast(coalesce(h.shared_ids, 0) as bigint) as shared_ids
from stats s left join shared h on s.landmark_id is not distinct from h.landmark_id
"""


# --- url_hygiene_by_host -------------------------------------------------------------------
def url_hygiene_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, index URLs that need cleaning: padded, plain http, over-long, non-ASCII."""
    index = _index(spark, data_dir).distinct()
    t = trimmed("url")
    rows = index.filter(clean_url("url").isNotNull()).withColumn("__t", t)
    return (rows.groupBy(url_host("url").alias("host"))
            .agg(F.count(F.lit(1)).alias("urls"),
                 F.sum((F.col("url") != F.col("__t")).cast("long")).alias("padded"),
                 F.sum(F.lower("__t").startswith("http://").cast("long")).alias("plain_http"),
                 F.sum((F.length("__t") > 2000).cast("long")).alias("long"),
                 F.sum(F.col("url").rlike("[^\\x00-\\x7F]").cast("long")).alias("non_ascii")))


URL_HYGIENE_BY_HOST_SQL = r"""
with rows as (select distinct id, url, landmark_id from image_index),
u as (select url, regexp_replace(url, '^\s+|\s+$', '', 'g') as t from rows
      where regexp_replace(url, '^\s+|\s+$', '', 'g') <> '')
select lower(regexp_extract(t, '://([^/?]*)', 1)) as host, count(*) as urls,
       count(*) filter (where url <> t) as padded,
       count(*) filter (where lower(t) like 'http://%') as plain_http,
       count(*) filter (where length(t) > 2000) as long,
       count(*) filter (where regexp_matches(url, '[^\x00-\x7F]')) as non_ascii
from u group by 1
"""


# --- class_size_histogram -----------------------------------------------------------------
SIZE_BANDS = [(1, 1, "1"), (2, 4, "2-4"), (5, 9, "5-9"), (10, 29, "10-29"), (30, 49, "30-49"),
              (50, 99, "50-99"), (100, 999, "100-999"), (1000, None, "1000+")]


def class_size_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many classes, and how many distinct images, fall in each class-size band."""
    sizes = C.class_sizes(C.clean_index(_index(spark, data_dir)))
    band = None
    for lo, hi, name in SIZE_BANDS:
        cond = F.col("n_ids") >= lo if hi is None else F.col("n_ids").between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (sizes.withColumn("band", band).groupBy("band")
            .agg(F.count(F.lit(1)).alias("classes"), F.sum("n_ids").cast("bigint").alias("images"),
                 F.max("n_ids").cast("bigint").alias("largest")))


CLASS_SIZE_HISTOGRAM_SQL = (
    f"with {CLEAN_INDEX_CTE}, sizes as (select landmark_id, count(*) as n from clean group by 1) "
    "select case when n = 1 then '1' when n <= 4 then '2-4' when n <= 9 then '5-9' "
    "when n <= 29 then '10-29' when n <= 49 then '30-49' when n <= 99 then '50-99' "
    "when n <= 999 then '100-999' else '1000+' end as band, count(*) as classes, "
    "cast(sum(n) as bigint) as images, max(n) as largest from sizes group by 1")


# --- ingest_image_index ------------------------------------------------------------------------
def ingest_image_index(index: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean index partitioned by landmark_id and the quarantined rows with their reason.

    Both outputs are replaced on a rerun; feeding the output back in as input writes
    the same rows, since cleaning is idempotent.
    """
    write_table(C.quarantine_index(index), f"{out_dir}/quarantine")
    return write_by_folder(C.clean_index(index), f"{out_dir}/index", "landmark_id")


def ingest_image_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw index with its declared schema, quarantine rows without a class or id, store the rest."""
    index = read_index(spark, f"{data_dir.rstrip('/')}/image_index.parquet", fmt="parquet")
    return ingest_image_index(index, job_path(spark, data_dir, "ingest_image_index"))


INGEST_IMAGE_INDEX_SQL = f"with {CLEAN_INDEX_CTE} select landmark_id, id, url from clean"


# --- shared_urls --------------------------------------------------------------------------------
def shared_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs listed under more than one image id: each would be downloaded more than once.

    URLs compare after trimming surrounding white space; empty URLs are left out.
    One row per such URL and id, with the number of ids that share the URL.
    """
    index = _index(spark, data_dir).select("id", clean_url("url").alias("url")) \
        .filter(F.col("url").isNotNull() & F.col("id").isNotNull())
    pairs = index.distinct()
    multi = pairs.groupBy("url").agg(F.count(F.lit(1)).alias("n_ids")).filter(F.col("n_ids") >= 2)
    return pairs.join(multi, "url").select("url", "id", "n_ids")


SHARED_URLS_SQL = (
    "with p as (select distinct id, " + CLEAN_URL_SQL.format(c="url") + " as url from image_index "
    "where id is not null) select url, id, count(*) over (partition by url) as n_ids "
    "from p where url is not null qualify n_ids >= 2")
