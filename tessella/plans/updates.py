"""Jobs over model weights and the per-shard updates that training rounds send back."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED
from ..operators import merge as M
from ..operators.models import new_model
from ..session import job_path
from ..sources.checkpoint import load_model, save_model, training_config
from ..sources.sinks import write_table
from ..sources.tables import read_table

# --- SQL building blocks (DuckDB) ----------------------------------------------------------------
FIRST_ATTEMPT_CTE = (
    "d as (select * from worker_updates qualify row_number() over (partition by update_id) = 1), "
    "low as (select * from (select *, min(attempt) over (partition by run_id, round, shard) as __la from d) "
    "where attempt = __la), "
    "r as (select * from low qualify row_number() over (partition by run_id, round, shard, tensor, chunk "
    "order by update_id) = 1), "
    "tr as (select * from r where acc is not null and values is not null)")
SHARD_WEIGHTS_CTE = (
    "sh as (select run_id, round, shard, first(acc) as acc, first(size) as size from tr group by 1, 2, 3), "
    "sw as (select *, {a} * (case when sum(acc) over w = 0 then 1.0 / count(*) over w "
    "else acc / sum(acc) over w end) + {b} * (cast(size as double) / sum(size) over w) as weight "
    "from sh window w as (partition by run_id, round))")


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "worker_updates")


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_weights")


def default_run(updates: DataFrame) -> str:
    """The first run in the log (smallest run_id); one scalar is read back."""
    row = updates.agg(F.min("run_id").alias("r")).collect()[0]
    if row["r"] is None:
        raise ValueError("the update log holds no runs")
    return row["r"]


# --- dedupe_worker_updates -------------------------------------------------------------------------
def dedupe_worker_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delta per (run, round, shard, chunk): lowest attempt only, repeated deliveries once."""
    r = M.first_attempts(_updates(spark, data_dir))
    return r.select("run_id", "round", "shard", "tensor", "chunk", "update_id", "attempt", "acc", "size",
                    "values", "sent_at")


DEDUPE_WORKER_UPDATES_SQL = (
    f"with {FIRST_ATTEMPT_CTE} select run_id, round, shard, tensor, chunk, update_id, attempt, acc, size, "
    "case when acc is not null and values is not null then values end as values, sent_at from r")


# --- shard_weights ---------------------------------------------------------------------------------
def shard_weights_job(spark: SparkSession, data_dir: str, weightages=(1, 0)) -> DataFrame:
    """Each trained shard's merge weight: a blend of its accuracy share and size share."""
    return M.shard_weights(M.first_attempts(_updates(spark, data_dir)), weightages)


SHARD_WEIGHTS_SQL = (f"with {FIRST_ATTEMPT_CTE}, {SHARD_WEIGHTS_CTE.format(a=1.0, b=0.0)} "
                     "select run_id, round, shard, acc, size, weight from sw")


# --- merge_mean ------------------------------------------------------------------------------------
def merge_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise mean of the trained shards' deltas per round and chunk."""
    return M.merge_mean(M.first_attempts(_updates(spark, data_dir)))


def _elementwise_sql(group: str, value: str, count_name: str, weight_join: str = "", weight: str = "1.0",
                     agg: str = "avg") -> str:
    return (
        f"u as (select {group}, shard, generate_subscripts(values, 1) as __i, "
        f"cast(unnest(values) as double) * {weight} as __v from tr {weight_join}), "
        f"e as (select {group}, __i, {agg}(__v) as __m from u group by {group}, __i), "
        f"l as (select {group}, list(__m order by __i) as values from e group by {group}), "
        f"c as (select {group}, cast(count(*) as integer) as {count_name} from tr group by {group}) "
        f"select {group}, {count_name}, values from l join c using ({group})")


MERGE_MEAN_SQL = f"with {FIRST_ATTEMPT_CTE}, " + _elementwise_sql("run_id, round, tensor, chunk", "values", "n_shards")


# --- merge_weighted --------------------------------------------------------------------------------
def merge_weighted_job(spark: SparkSession, data_dir: str, weightages=(1, 0)) -> DataFrame:
    """Weighted sum of the trained shards' deltas, weights from accuracy and size shares."""
    results = M.first_attempts(_updates(spark, data_dir))
    return M.merge_weighted(results, M.shard_weights(results, weightages))


MERGE_WEIGHTED_SQL = (
    f"with {FIRST_ATTEMPT_CTE}, {SHARD_WEIGHTS_CTE.format(a=1.0, b=0.0)}, "
    + _elementwise_sql("run_id, round, tensor, chunk", "values", "n_shards",
                       weight_join="join sw using (run_id, round, shard)", weight="sw.weight", agg="sum")
    .replace("select run_id, round, tensor, chunk, shard,", "select tr.run_id, tr.round, tensor, chunk, tr.shard,", 1))


# --- merge_sum -------------------------------------------------------------------------------------
def merge_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all trained deltas per chunk over a whole run, as additive updates apply them."""
    return M.merge_sum(M.first_attempts(_updates(spark, data_dir)))


MERGE_SUM_SQL = f"with {FIRST_ATTEMPT_CTE}, " + _elementwise_sql("run_id, tensor, chunk", "values", "n_updates",
                                                                 agg="sum")


# --- weight_delta ---------------------------------------------------------------------------------
def scaled_copy(weights: DataFrame, factor: float = 0.9) -> DataFrame:
    """A copy in which every trainable value v becomes float32(v * factor); frozen values stay."""
    scaled = F.transform("values", lambda v: (v.cast("double") * F.lit(factor)).cast("float"))
    return weights.withColumn("values", F.when(F.col("trainable"), scaled).otherwise(F.col("values")))


def weight_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-chunk deltas between the model and an updated copy of it (trainable values scaled by 0.9)."""
    before = _weights(spark, data_dir)
    return M.weight_delta(before, scaled_copy(before))


WEIGHT_DELTA_SQL = (
    "select tensor, chunk, trainable, case when trainable then list_transform(values, lambda v: "
    "cast(v as double) - cast(cast(cast(v as double) * cast(0.9 as double) as float) as double)) "
    "else list_transform(values, lambda v: cast(0.0 as double)) end as values from model_weights")


# --- apply_delta ---------------------------------------------------------------------------------
def apply_delta_job(spark: SparkSession, data_dir: str, run_id: str | None = None, round_: int = 0) -> DataFrame:
    """The model after one round's mean delta: old weights minus the merged delta, frozen tensors kept."""
    updates = _updates(spark, data_dir)
    run_id = run_id or default_run(updates)
    results = M.first_attempts(updates.filter((F.col("run_id") == run_id) & (F.col("round") == round_)))
    merged = M.merge_mean(results).select("tensor", "chunk", "values")
    return M.apply_delta(_weights(spark, data_dir), merged).select("tensor", "chunk", "trainable", "values")


APPLY_DELTA_SQL = (
    "with wu as (select * from worker_updates where run_id = (select min(run_id) from worker_updates) "
    "and round = 0), "
    + FIRST_ATTEMPT_CTE.replace("from worker_updates", "from wu") + ", "
    + _elementwise_sql("tensor, chunk", "values", "n_shards").replace(
        "select tensor, chunk, n_shards, values from l join c using (tensor, chunk)",
        ", m as (select tensor, chunk, values from l) "
        "select w.tensor, w.chunk, w.trainable, case when w.trainable and m.values is not null then "
        "list_transform(list_zip(w.values, m.values), lambda p: cast(p[1] as double) - p[2]) "
        "else list_transform(w.values, lambda v: cast(v as double)) end as values "
        "from model_weights w left join m using (tensor, chunk)"))


# --- merge_round ----------------------------------------------------------------------------------
def merge_round(weights: DataFrame, updates: DataFrame, run_id: str, round_: int, weightages=(1, 0),
                out_dir: str | None = None) -> DataFrame:
    """Close one synchronous round: weights minus sum_i w_i * delta_i over trained first attempts.

    Writes the new weights as the next model version and a report of the shards left
    out, when ``out_dir`` is given.  Fails when no shard of the round trained.
    """
    M.check_weightages(weightages)
    rows = updates.filter((F.col("run_id") == run_id) & (F.col("round") == round_))
    results = M.first_attempts(rows, only_attempt=1)
    if results.filter(F.col("trained")).limit(1).count() == 0:
        raise ValueError(f"no shard trained in run {run_id} round {round_}")
    merged = M.merge_weighted(results, M.shard_weights(results, weightages)).select("tensor", "chunk", "values")
    new = M.apply_delta(weights, merged, as_float=True)
    if out_dir is None:
        return new
    left_out = (M.deliveries_once(rows).groupBy("shard")
                .agg(F.min("attempt").alias("first_attempt"),
                     F.max(F.when(F.col("attempt") == 1, F.col("acc").isNotNull() & F.col("values").isNotNull()))
                     .alias("trained"))
                .filter(~F.coalesce(F.col("trained"), F.lit(False)))
                .withColumn("reason", F.when(F.col("first_attempt") > 1, F.lit("no first attempt"))
                            .otherwise(F.lit("did not train"))))
    write_table(left_out.select("shard", "reason"), f"{out_dir}/left_out")
    return write_table(new, f"{out_dir}/models/after_round={round_}")


def merge_round_job(spark: SparkSession, data_dir: str, run_id: str | None = None, round_: int = 0,
                    weightages=(1, 0)) -> DataFrame:
    """New model weights after merging one round's shard deltas by accuracy and size shares."""
    updates = _updates(spark, data_dir)
    run_id = run_id or default_run(updates)
    return merge_round(_weights(spark, data_dir), updates, run_id, round_, weightages,
                       out_dir=job_path(spark, data_dir, "merge_round", run_id))


MERGE_ROUND_SQL = (
    "with wu as (select * from worker_updates where run_id = (select min(run_id) from worker_updates) "
    "and round = 0 and attempt = 1), "
    + FIRST_ATTEMPT_CTE.replace("from worker_updates", "from wu") + ", "
    + SHARD_WEIGHTS_CTE.format(a=1.0, b=0.0) + ", "
    + _elementwise_sql("tensor, chunk", "values", "n_shards", weight_join="join sw using (run_id, round, shard)",
                       weight="sw.weight", agg="sum").replace(
        "select tensor, chunk, shard,", "select tensor, chunk, tr.shard,", 1).replace(
        "select tensor, chunk, n_shards, values from l join c using (tensor, chunk)",
        ", m as (select tensor, chunk, values from l) "
        "select w.tensor, w.chunk, w.position, w.shape, w.trainable, case when w.trainable and m.values is not null "
        "then list_transform(list_zip(w.values, m.values), lambda p: cast(cast(p[1] as double) - p[2] as float)) "
        "else w.values end as values from model_weights w left join m using (tensor, chunk)"))


# --- late_update_report ---------------------------------------------------------------------------
def late_update_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard results that arrived after the next round had begun."""
    rows = M.deliveries_once(_updates(spark, data_dir))
    starts = rows.groupBy("run_id", "round").agg(F.min("sent_at").alias("__next_start")) \
        .withColumn("round", F.col("round") - 1)
    shards = rows.groupBy("run_id", "round", "shard").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"), F.min("sent_at").alias("first_sent_at"))
    return (shards.join(starts, ["run_id", "round"], "left")
            .withColumn("late", F.coalesce(F.col("first_sent_at") > F.col("__next_start"), F.lit(False)))
            .drop("__next_start"))


LATE_UPDATE_REPORT_SQL = (
    "with d as (select * from worker_updates qualify row_number() over (partition by update_id) = 1), "
    "st as (select run_id, round, min(sent_at) as start from d group by 1, 2), "
    "sh as (select run_id, round, shard, cast(count(distinct attempt) as integer) as attempts, "
    "min(sent_at) as first_sent_at from d group by 1, 2, 3) "
    "select sh.run_id, sh.round, sh.shard, sh.attempts, sh.first_sent_at, "
    "coalesce(sh.first_sent_at > st.start, false) as late from sh left join st "
    "on st.run_id = sh.run_id and st.round = sh.round + 1")


# --- round_progress --------------------------------------------------------------------------------
def round_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round: shards reported, trained, skipped and re-sent, repeated rows, missing chunks."""
    updates = _updates(spark, data_dir)
    weights = _weights(spark, data_dir)
    results = M.first_attempts(updates)
    shard = results.groupBy("run_id", "round", "shard").agg(F.max("trained").alias("trained"))
    attempts = (M.deliveries_once(updates).groupBy("run_id", "round", "shard")
                .agg(F.count_distinct("attempt").alias("__na")))
    trainable = weights.filter(F.col("trainable")).select("tensor", "chunk").distinct()
    n_trainable = trainable.count()
    sent = (results.join(trainable, ["tensor", "chunk"], "left_semi")
            .groupBy("run_id", "round", "shard").agg(F.count_distinct("tensor", "chunk").alias("__ns")))
    per_shard = (shard.join(attempts, ["run_id", "round", "shard"])
                 .join(sent, ["run_id", "round", "shard"], "left")
                 .withColumn("__missing", F.when(F.col("trained"), F.lit(n_trainable) - F.coalesce("__ns", F.lit(0)))
                             .otherwise(0)))
    rows = updates.groupBy("run_id", "round").agg(
        (F.count(F.lit(1)) - F.count_distinct("update_id")).alias("repeated_rows"))
    per_round = per_shard.groupBy("run_id", "round").agg(
        F.count(F.lit(1)).cast("int").alias("reported"),
        F.sum(F.col("trained").cast("int")).cast("int").alias("trained"),
        F.sum((F.col("__na") > 1).cast("int")).cast("int").alias("resent"),
        F.sum("__missing").cast("bigint").alias("missing_chunks"))
    return (per_round.join(rows, ["run_id", "round"])
            .select("run_id", "round", "reported", "trained",
                    (F.col("reported") - F.col("trained")).cast("int").alias("skipped"), "resent",
                    F.col("repeated_rows").cast("bigint"), "missing_chunks"))


ROUND_PROGRESS_SQL = (
    f"with {FIRST_ATTEMPT_CTE}, "
    "sh as (select run_id, round, shard, bool_or(acc is not null and values is not null) as trained "
    "from r group by 1, 2, 3), "
    "att as (select run_id, round, shard, count(distinct attempt) as na from d group by 1, 2, 3), "
    "tc as (select distinct tensor, chunk from model_weights where trainable), "
    "nt as (select count(*) as n from tc), "
    "sent as (select run_id, round, shard, count(distinct (tensor, chunk)) as ns from r "
    "where (tensor, chunk) in (select (tensor, chunk) from tc) group by 1, 2, 3), "
    "rw as (select run_id, round, count(*) - count(distinct update_id) as repeated_rows from worker_updates "
    "group by 1, 2) "
    "select sh.run_id, sh.round, cast(count(*) as integer) as reported, "
    "cast(count(*) filter (where trained) as integer) as trained, "
    "cast(count(*) filter (where not trained) as integer) as skipped, "
    "cast(count(*) filter (where na > 1) as integer) as resent, max(rw.repeated_rows) as repeated_rows, "
    "cast(sum(case when trained then (select n from nt) - coalesce(ns, 0) else 0 end) as bigint) as missing_chunks "
    "from sh join att using (run_id, round, shard) left join sent using (run_id, round, shard) "
    "join rw on rw.run_id = sh.run_id and rw.round = sh.round group by sh.run_id, sh.round")


# --- new_model -----------------------------------------------------------------------------------------
def new_model_job(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (256, 256), n_classes: int = 1066,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Put an untrained head on the model's frozen extractor and save it as a checkpoint to start training from."""
    path = job_path(spark, data_dir, "new_model")
    save_model(new_model(_weights(spark, data_dir), hidden, n_classes, seed), training_config(), path)
    return load_model(spark, path)[0]


# --- model_checkpoint_roundtrip ----------------------------------------------------------------------
def model_checkpoint_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model's weights with its training configuration, load them back unchanged."""
    weights = _weights(spark, data_dir)
    config = training_config("synchronous", "epoch", None, 32)
    path = job_path(spark, data_dir, "model_checkpoint_roundtrip", "checkpoint")
    save_model(weights, config, path)
    loaded, loaded_config = load_model(spark, path)
    text = json.dumps({k: loaded_config[k] for k in ("mode", "frequency", "num_workers",
                                                                   "batch_size")})
    return loaded.select("tensor", "chunk", "position", "shape", "trainable", "values",
                         F.lit(text).alias("config"))
