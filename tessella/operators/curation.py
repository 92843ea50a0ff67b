"""Choosing a class-balanced set of images from a large, dirty index.

Conventions: an index DataFrame has ``landmark_id bigint, id string, url string``.
Every random choice comes from ``seeded_hash``: classes are ranked by
``H('class', landmark_id)``, quotas are ``lo + H('quota', landmark_id) mod (hi-lo+1)``,
and images within a class are ranked by ``(H('row', id), id)``.  Draws are therefore
reproducible under any partitioning and each class can be ranked independently.

Skew: one class may hold a tenth or more of the index.  Counting is a partial
aggregation; drawing at most ``hi`` images per class is a per-group top-k that Spark
plans as ``WindowGroupLimit`` before the shuffle; full ranks (backup positions) use
``ordinal_within`` so the hot class is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED, clean_url, seeded_hash, uniform_int
from .ordering import adaptive_hash_bucket, ordinal_within


def quarantine_index(index: DataFrame) -> DataFrame:
    """Rows that cannot be placed: no class, or no id, with the reason."""
    reason = (F.when(F.col("landmark_id").isNull(), F.lit("no_class"))
               .when(F.col("id").isNull(), F.lit("no_id")))
    return index.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def clean_index(index: DataFrame) -> DataFrame:
    """One row per distinct (landmark_id, id) with a class and an id.

    url is trimmed of surrounding white space, empty becomes null, and of several
    listed URLs the smallest in code-point order is kept.
    """
    return (index
            .filter(F.col("landmark_id").isNotNull() & F.col("id").isNotNull())
            .groupBy("landmark_id", "id")
            .agg(F.min(clean_url("url")).alias("url")))


def class_counts(index: DataFrame) -> DataFrame:
    """Distinct ids and listed rows (repeats included) of every non-null class."""
    return (index.filter(F.col("landmark_id").isNotNull())
            .groupBy("landmark_id")
            .agg(F.count_distinct("id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows")))


def class_sizes(clean: DataFrame) -> DataFrame:
    """n_ids per class of a clean index."""
    return clean.groupBy("landmark_id").agg(F.count(F.lit(1)).alias("n_ids"))


def eligible_classes(clean: DataFrame, min_count: int = 50) -> DataFrame:
    """Classes with at least ``min_count`` distinct ids: landmark_id, n_ids."""
    return class_sizes(clean).filter(F.col("n_ids") >= min_count)


def sample_classes(classes: DataFrame, k: int = 1066, seed: int = DEFAULT_SEED) -> DataFrame:
    """k classes uniformly without replacement (all of them when fewer exist).

    Ranking by a per-class hash and keeping the first k is a top-k
    (``TakeOrderedAndProject``): each task keeps k rows, then one merge.
    """
    order = [seeded_hash("class", "landmark_id", seed), F.col("landmark_id")]
    return classes.orderBy(*order).limit(k)


def class_quota(classes: DataFrame, lo: int = 30, hi: int = 50, seed: int = DEFAULT_SEED,
                tag: str = "quota") -> DataFrame:
    """Add ``quota``: uniform on lo..hi, fixed by (seed, landmark_id)."""
    return classes.withColumn("quota", uniform_int(tag, "landmark_id", lo, hi, seed))


def rows_of_classes(clean: DataFrame, classes: DataFrame) -> DataFrame:
    """Clean index rows whose class is in ``classes`` (a semi join on landmark_id).

    The class table is small next to the index; adaptive execution turns the join
    into a broadcast once it has measured that side, and falls back to a shuffle
    join when it is not small.
    """
    return clean.join(classes.select("landmark_id").distinct(), "landmark_id", "left_semi")


def row_order(seed: int = DEFAULT_SEED, tag: str = "row"):
    """The seeded random order of images within a class."""
    return [seeded_hash(tag, "id", seed), F.col("id")]


def top_per_class(df: DataFrame, limit_col: str, max_limit: int, order, name: str = "rank") -> DataFrame:
    """Keep the first ``limit_col`` rows of each class in ``order``; ``name`` is 1-based.

    The extra literal bound ``<= max_limit`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a huge class ships at most
    ``max_limit`` rows per task instead of all of its rows.
    """
    w = Window.partitionBy("landmark_id").orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
              .filter((F.col(name) <= F.lit(max_limit)) & (F.col(name) <= F.col(limit_col)))
              .withColumn(name, F.col(name).cast("int")))


def sample_per_class(rows: DataFrame, quotas: DataFrame, hi: int = 50,
                     seed: int = DEFAULT_SEED, tag: str = "row") -> DataFrame:
    """Exactly ``quota`` distinct ids per class, without replacement: adds quota and draw."""
    with_quota = rows.join(quotas.select("landmark_id", "quota"), "landmark_id")
    return top_per_class(with_quota, "quota", hi, row_order(seed, tag), name="draw")


def backup_pool(rows: DataFrame, quotas: DataFrame, seed: int = DEFAULT_SEED,
                tag: str = "row") -> DataFrame:
    """Every id of a class not drawn as a pick, with its 1-based position in the backup order.

    ``quotas`` needs landmark_id, quota and n_ids; n_ids sizes the hash buckets so even
    the largest class is ranked by many tasks.
    """
    joined = rows.join(quotas.select("landmark_id", "quota", "n_ids"), "landmark_id")
    h = seeded_hash(tag, "id", seed)
    ranked = ordinal_within(joined.withColumn("__h", h), ["landmark_id"],
                            adaptive_hash_bucket(F.col("__h"), F.col("n_ids")),
                            [F.col("__h"), F.col("id")])
    return (ranked.filter(F.col("ordinal") >= F.col("quota"))
            .select("landmark_id", "id", (F.col("ordinal") - F.col("quota") + 1).cast("int").alias("position")))


def keep_first_usable(candidates: DataFrame, order, hi: int, limit_col: str = "quota",
                      usable_col: str = "usable") -> DataFrame:
    """Backfill: per class, the first ``quota`` usable candidates in ``order``.

    That is every usable pick plus as many usable backups as picks failed; a class
    whose usable candidates run out stays short.  ``rank`` is 1-based among kept rows.
    """
    usable = candidates.filter(F.col(usable_col))
    return top_per_class(usable, limit_col, hi, order, name="rank")


def picks(candidates: DataFrame, order, hi: int, limit_col: str = "quota") -> DataFrame:
    """The first ``quota`` candidates of each class in ``order`` (usable or not)."""
    return top_per_class(candidates, limit_col, hi, order, name="__pick").select("landmark_id", "id")


def backfill(candidates: DataFrame, order, hi: int, limit_col: str = "quota",
             usable_col: str = "usable") -> DataFrame:
    """Kept rows with ``is_backup`` (not among the class's picks) and ``rank``."""
    kept = keep_first_usable(candidates, order, hi, limit_col, usable_col)
    chosen = picks(candidates, order, hi, limit_col).withColumn("__is_pick", F.lit(True))
    return (kept.join(chosen, ["landmark_id", "id"], "left")
            .withColumn("is_backup", F.col("__is_pick").isNull())
            .drop("__is_pick"))


def target_paths(clean: DataFrame, root: str) -> DataFrame:
    """Destination ``<root>/<landmark_id>/<id>.jpg`` with forward slashes only."""
    base = root.replace("\\", "/").rstrip("/")
    return clean.select("landmark_id", "id", F.concat_ws(
        "/", F.lit(base), F.col("landmark_id").cast("string"), F.concat(F.col("id"), F.lit(".jpg"))
    ).alias("target"))


def conflicting_labels(index: DataFrame) -> DataFrame:
    """Ids listed under two or more distinct classes, with the classes ascending."""
    return (index.filter(F.col("landmark_id").isNotNull())
            .groupBy("id")
            .agg(F.array_sort(F.collect_set("landmark_id")).alias("classes"))
            .withColumn("n_classes", F.size("classes").cast("int"))
            .filter(F.col("n_classes") >= 2))
