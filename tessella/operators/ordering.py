"""Dense ordinals without loading a whole group into one task.

Spark's ``row_number()`` over ``Window.partitionBy(g)`` sorts each group ``g`` inside a
single task.  With one class or shard holding a third of all rows that task becomes
the job.  ``ordinal_within`` splits every group into ordered sub-ranges ("buckets"):

1. count rows per (group, bucket)              - a partial aggregation, tiny output
2. exclusive running sum of those counts      - a window over the small count table
3. row_number within (group, bucket)          - bounded sorts, many tasks
4. ordinal = bucket offset + row number - 1    - join on (group, bucket)

The caller supplies a bucket column that is ordered consistently with the order
columns (a file name for file order, the top bits of a uniform hash for a random
order), so the result is the exact rank within the group.  Without groups, step 2 is
itself distributed (``exclusive_prefix_sum``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.sinks import write_table

#: rows a single (group, bucket) sort is meant to hold
DEFAULT_BUCKET_ROWS = 200_000


def hash_bucket(hash_col: Column | str, expected_rows: int,
                target_rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Top bits of a uniform 60-bit hash, enough of them that a bucket holds ~target_rows."""
    hash_col = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    bits = max(0, min(30, math.ceil(math.log2(max(1, expected_rows) / target_rows))))
    return F.shiftright(hash_col, 60 - bits) if bits else F.lit(0).cast("bigint")


def adaptive_hash_bucket(hash_col: Column | str, group_rows: Column | str,
                         target_rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Like ``hash_bucket`` but sized per group from a column holding the group's row count."""
    hash_col = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    group_rows = F.col(group_rows) if isinstance(group_rows, str) else group_rows
    bits = F.least(F.lit(30), F.greatest(
        F.lit(0), F.ceil(F.log2(F.greatest(group_rows, F.lit(1)) / F.lit(target_rows))))).cast("int")
    # floor(h / 2^(60 - bits)) is non-decreasing in h, which is all a bucket needs
    return F.floor(hash_col / F.pow(F.lit(2.0), F.lit(60) - bits)).cast("bigint")


def exclusive_prefix_sum(table: DataFrame, order_col: str, value_col: str, name: str,
                         rows_per_part: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over all rows before this one in ``order_col`` order.

    Distributed: rows are range-partitioned by ``order_col``, the partition of every row is
    written down (so the ranges stay fixed), each partition sums its own rows, the
    partition totals (one row per partition) give each partition's offset, and every
    partition then runs its own window.  No task sorts more than one range.
    """
    spark = table.sparkSession
    n = table.count()
    parts = max(1, math.ceil(n / (rows_per_part or DEFAULT_BUCKET_ROWS)))
    ranged = write_table(table.repartitionByRange(parts, order_col)
                         .withColumn("__part", F.spark_partition_id()),
                         work_path(spark, "prefix_sums", name))
    totals = ranged.groupBy("__part").agg(F.sum(value_col).alias("__total"))
    w_parts = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    part_off = totals.select("__part", F.coalesce(F.sum("__total").over(w_parts), F.lit(0)).alias("__part_off"))
    w_rows = Window.partitionBy("__part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("__in", F.coalesce(F.sum(value_col).over(w_rows), F.lit(0)))
    return (within.join(F.broadcast(part_off), "__part")
            .withColumn(name, F.col("__part_off") + F.col("__in"))
            .drop("__part", "__part_off", "__in"))


def ordinal_within(df: DataFrame, group_cols: Sequence[str], bucket: Column,
                   order_cols: Sequence[Column | str], name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 0-based rank of each row within ``group_cols`` by ``order_cols``.

    ``bucket`` must be non-decreasing along ``order_cols`` within a group.  An empty
    ``group_cols`` ranks the whole DataFrame.
    """
    group_cols = list(group_cols)
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("__n"))
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(*group_cols, b, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    else:
        # there may be very many buckets (e.g. one per tensor file): no single task sorts them all
        counts = write_table(counts, work_path(df.sparkSession, "prefix_sums", "counts"))
        offsets = exclusive_prefix_sum(counts, b, "__n", "__off").select(b, "__off")
    rn = F.row_number().over(Window.partitionBy(*group_cols, b).orderBy(*order_cols))
    ranked = with_bucket.withColumn("__rn", rn)
    out = ranked.join(offsets, on=[*group_cols, b], how="inner")
    return out.withColumn(name, (F.col("__off") + F.col("__rn") - 1).cast("bigint")) \
              .drop(b, "__off", "__rn")
