"""Assigning examples to shards (one shard = one learner).

A shard is a column value, never a physical partition, so adaptive execution or a
different cluster size cannot change a result.  Positional rules (consecutive runs
in file order, round robin, the last tenth of a shard, mini-batches) need dense
ordinals; they come from ``ordinal_within`` with the tensor file as the bucket, so
no sort ever holds more than one file's rows of one shard.  The seeded shuffle ranks
by a uniform hash, bucketed by its top bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED, seeded_digest, seeded_hash
from .ordering import hash_bucket, ordinal_within



def file_order():
    """File order of examples: x file name, then row position."""
    return [F.col("source"), F.col("row_idx")]


def example_key():
    """A text key naming one example: '<source>:<row_idx>'."""
    return F.concat(F.col("source"), F.lit(":"), F.col("row_idx").cast("string"))


def file_ordinal(examples: DataFrame, group_cols=(), name: str = "ordinal") -> DataFrame:
    """0-based position in file order (x file name, then row_idx), within ``group_cols``."""
    return ordinal_within(examples, list(group_cols), F.col("source"), file_order(), name)


def shuffle_ordinal(examples: DataFrame, seed: int = DEFAULT_SEED, name: str = "ordinal",
                    total: int | None = None) -> DataFrame:
    """A seeded uniformly random permutation 0..N-1, independent of partitioning."""
    n = total if total is not None else examples.count()
    keyed = examples.withColumn("__digest", seeded_digest("shuffle", example_key(), seed))
    bucket = hash_bucket(seeded_hash("shuffle", example_key(), seed), n)
    return ordinal_within(keyed, [], bucket, ["__digest", *file_order()], name).drop("__digest")


def shard_by_label(examples: DataFrame, n: int = 8) -> DataFrame:
    """shard = label mod n, so no class spans two shards."""
    return examples.withColumn("shard", F.pmod(F.col("label"), F.lit(n)).cast("int"))


def shard_evenly(examples: DataFrame, n: int = 8, ordinal_col: str = "ordinal",
                 total: int | None = None) -> DataFrame:
    """shard = floor(i * n / N) for ordinal i: consecutive runs whose sizes differ by at most one."""
    total = total if total is not None else examples.count()
    return examples.withColumn("shard", F.expr(f"cast(({ordinal_col} * {n}) div {max(total, 1)} as int)"))


def rebalance(examples: DataFrame, num_workers: int = 8, ordinal_col: str = "ordinal") -> DataFrame:
    """shard = i mod num_workers (round robin), discarding any label placement."""
    return examples.withColumn("shard", F.pmod(F.col(ordinal_col), F.lit(num_workers)).cast("int"))


def shard_sizes(sharded: DataFrame) -> DataFrame:
    """Examples per shard."""
    return sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("shard_size"))


def shard_profile(sharded: DataFrame) -> DataFrame:
    """Per (shard, label): n, share of the shard, shard_size."""
    per = sharded.groupBy("shard", "label").agg(F.count(F.lit(1)).alias("n"))
    size = F.sum("n").over(Window.partitionBy("shard"))
    return (per.withColumn("shard_size", size.cast("bigint"))
            .withColumn("share", F.col("n") / F.col("shard_size")))


def validation_split(sharded: DataFrame, fraction: float = 0.1) -> DataFrame:
    """role: the first floor(n * (1 - fraction)) rows of each shard in file order train, the rest validate."""
    ranked = file_ordinal(sharded, ["shard"], name="__k")
    sizes = shard_sizes(sharded)
    keep = F.floor(F.col("shard_size") * F.lit(1.0 - fraction))
    return (ranked.join(sizes, "shard")
            .withColumn("role", F.when(F.col("__k") < keep, F.lit("train")).otherwise(F.lit("validation")))
            .drop("__k", "shard_size"))


def assign_batches(sharded: DataFrame, batch_size: int = 32) -> DataFrame:
    """batch = floor((k - 1) / batch_size) for the k-th row of a shard in file order."""
    ranked = file_ordinal(sharded, ["shard"], name="__k")
    return ranked.withColumn("batch", F.expr(f"cast(__k div {batch_size} as int)")).drop("__k")


def trainable_shards(sharded: DataFrame, batch_size: int = 128) -> DataFrame:
    """Per shard: size and whether it trains (strictly more examples than one batch)."""
    return (sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))
            .withColumn("trains", F.col("size") > F.lit(batch_size)))


def label_skew(sharded: DataFrame) -> DataFrame:
    """Per shard: n, distinct labels and the most frequent label's share."""
    per = sharded.groupBy("shard", "label").agg(F.count(F.lit(1)).alias("c"))
    return (per.groupBy("shard")
            .agg(F.sum("c").alias("n"), F.count(F.lit(1)).cast("int").alias("labels"), F.max("c").alias("top"))
            .withColumn("top_share", F.col("top") / F.col("n")).drop("top"))
