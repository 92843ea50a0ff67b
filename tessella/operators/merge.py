"""Merging the weight deltas that training shards send back.

Weights and deltas are stored as chunks: one row per (tensor, chunk) holding up to
4,096 values.  Element-wise means and (weighted) sums over shards are computed with
MLlib's ``Summarizer`` - a JVM aggregate with partial aggregation, so each task
combines the chunks it holds before the shuffle and no value is exploded into a row
of its own.  Joins between deltas and weights are on (tensor, chunk).

Shard weights for a round with trained shards i = 1..S, accuracy a_i and size n_i,
and weightages (A, B):  w_i = A/(A+B) * a_i/sum(a) + B/(A+B) * n_i/sum(n); the
accuracy term is 1/S when every a_i is 0.  Without weightages w_i = 1/S.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUND_KEYS = ["run_id", "round"]
SHARD_KEYS = ["run_id", "round", "shard"]
CHUNK_KEYS = ["tensor", "chunk"]


def check_weightages(weightages) -> tuple[float, float]:
    """(A, B) must be two non-negative numbers with a positive sum."""
    if weightages is None:
        raise ValueError("weightages must be a pair (A, B)")
    try:
        a, b = (float(x) for x in weightages)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"weightages must be a pair of numbers, got {weightages!r}") from exc
    if a < 0 or b < 0 or a + b <= 0:
        raise ValueError(f"weightages must be non-negative with a positive sum, got {weightages!r}")
    return a, b


def deliveries_once(updates: DataFrame) -> DataFrame:
    """Each sent row once (repeated deliveries share update_id)."""
    return updates.dropDuplicates(["update_id"])


def first_attempts(updates: DataFrame, only_attempt: int | None = None) -> DataFrame:
    """Rows of the lowest attempt of each (run_id, round, shard), one per chunk, with ``trained``.

    A shard result holds one row per chunk, so the window below is bounded by the
    model's chunk count, not by the data.  ``only_attempt`` keeps that attempt instead.
    """
    rows = deliveries_once(updates)
    if only_attempt is not None:
        rows = rows.filter(F.col("attempt") == only_attempt)
    else:
        low = F.min("attempt").over(Window.partitionBy(*SHARD_KEYS))
        rows = rows.withColumn("__low", low).filter(F.col("attempt") == F.col("__low")).drop("__low")
    one = F.row_number().over(Window.partitionBy(*SHARD_KEYS, *CHUNK_KEYS).orderBy("update_id"))
    rows = rows.withColumn("__n", one).filter(F.col("__n") == 1).drop("__n")
    trained = F.col("acc").isNotNull() & F.col("values").isNotNull()
    return (rows.withColumn("trained", trained)
                .withColumn("values", F.when(F.col("trained"), F.col("values"))))


def trained_rows(results: DataFrame) -> DataFrame:
    """Rows of shards that trained (non-null accuracy and delta)."""
    return results.filter(F.col("trained"))


def shard_weights(results: DataFrame, weightages=(1, 0)) -> DataFrame:
    """One row per trained shard: run_id, round, shard, acc, size, weight (summing to 1 per round)."""
    a, b = check_weightages(weightages)
    shards = (trained_rows(results).groupBy(*SHARD_KEYS)
              .agg(F.first("acc").alias("acc"), F.first("size").alias("size")))
    w = Window.partitionBy(*ROUND_KEYS)
    s = F.count(F.lit(1)).over(w)
    sum_a = F.sum("acc").over(w)
    sum_n = F.sum("size").over(w)
    acc_share = F.when(sum_a == 0, F.lit(1.0) / s).otherwise(F.col("acc") / sum_a)
    size_share = F.col("size").cast("double") / sum_n
    weight = F.lit(a / (a + b)) * acc_share + F.lit(b / (a + b)) * size_share
    return shards.withColumn("weight", weight)


def weights_from_stats(stats: list[tuple[int, float, int]], weightages=(1, 0)) -> dict[int, float]:
    """The same blend as ``shard_weights`` for one round, from (shard, acc, size) of its trained shards.

    ``None`` weightages give the plain average 1/S.  Used when a round's shard count is
    known to be small (a training loop's own shards), to avoid a window and a join.
    """
    if not stats:
        return {}
    s = len(stats)
    if weightages is None:
        return {shard: 1.0 / s for shard, _, _ in stats}
    a, b = check_weightages(weightages)
    sum_a = sum(acc for _, acc, _ in stats)
    sum_n = sum(size for _, _, size in stats)
    out = {}
    for shard, acc, size in stats:
        acc_share = 1.0 / s if sum_a == 0 else acc / sum_a
        out[shard] = a / (a + b) * acc_share + b / (a + b) * (size / sum_n)
    return out


def merge_with_weights(results: DataFrame, weights: dict[int, float], keys=CHUNK_KEYS) -> DataFrame:
    """Element-wise sum of weight[shard] * delta per chunk, the weights given as a literal map."""
    pairs = []
    for shard, w in weights.items():
        pairs += [F.lit(int(shard)), F.lit(float(w))]
    weight = F.element_at(F.create_map(*pairs), F.col("shard")) if pairs else F.lit(0.0)
    rows = trained_rows(results).withColumn("values", _weighted(weight))
    return (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("int").alias("n_shards"),
                 vector_to_array(Summarizer.sum(_vec())).alias("values")))


def mean_weights(results: DataFrame) -> DataFrame:
    """Plain average: every trained shard of a round weighs 1/S."""
    shards = trained_rows(results).select(*SHARD_KEYS).distinct()
    return shards.withColumn("weight", F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy(*ROUND_KEYS)))


def _vec(col: str = "values") -> Column:
    return array_to_vector(F.transform(F.col(col), lambda v: v.cast("double")))


def _weighted(weight: Column) -> Column:
    """The deltas times their shard's weight; a sum of these is defined even where every weight is 0."""
    return F.transform("values", lambda v: v.cast("double") * weight)


def merge_mean(results: DataFrame, keys=(*ROUND_KEYS, *CHUNK_KEYS)) -> DataFrame:
    """Element-wise mean of the trained shards' deltas per key: n_shards, values (double)."""
    return (trained_rows(results).groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("int").alias("n_shards"),
                 vector_to_array(Summarizer.mean(_vec())).alias("values")))


def merge_weighted(results: DataFrame, weights: DataFrame) -> DataFrame:
    """Element-wise sum of weight_i * delta_i per (run_id, round, tensor, chunk)."""
    rows = (trained_rows(results).join(weights.select(*SHARD_KEYS, "weight"), SHARD_KEYS)
            .withColumn("values", _weighted(F.col("weight"))))
    return (rows.groupBy(*ROUND_KEYS, *CHUNK_KEYS)
            .agg(F.count(F.lit(1)).cast("int").alias("n_shards"),
                 vector_to_array(Summarizer.sum(_vec())).alias("values")))


def merge_sum(results: DataFrame) -> DataFrame:
    """Element-wise sum of all trained deltas of a run per chunk (additive updates)."""
    return (trained_rows(results).groupBy("run_id", *CHUNK_KEYS)
            .agg(F.count(F.lit(1)).cast("int").alias("n_updates"),
                 vector_to_array(Summarizer.sum(_vec())).alias("values")))


def weight_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per (tensor, chunk): before minus after, element by element, in double."""
    a = after.select(*CHUNK_KEYS, F.col("values").alias("__after"))
    return (before.join(a, CHUNK_KEYS)
            .select(*CHUNK_KEYS, "trainable",
                    F.zip_with("values", "__after", lambda x, y: x.cast("double") - y.cast("double"))
                    .alias("values")))


def apply_delta(weights: DataFrame, merged: DataFrame, as_float: bool = False) -> DataFrame:
    """New weights = old weights - merged delta; frozen tensors and chunks without a delta keep theirs.

    ``weights`` carries the model's columns; the merged table has tensor, chunk, values.
    The join is on (tensor, chunk) and the merged side has at most one row per chunk.
    """
    d = merged.select(*CHUNK_KEYS, F.col("values").alias("__d"))
    new = F.when(F.col("trainable") & F.col("__d").isNotNull(),
                 F.zip_with("values", "__d", lambda x, y: x.cast("double") - y)) \
        .otherwise(F.transform("values", lambda x: x.cast("double")))
    if as_float:
        new = F.transform(new, lambda x: x.cast("float"))
    out = weights.join(d, CHUNK_KEYS, "left").withColumn("values", new).drop("__d")
    return out.select(*weights.columns)
