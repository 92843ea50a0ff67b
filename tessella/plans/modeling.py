"""Scoring and training jobs over the tensor-file examples and a chunked model.

Examples are the valid pairs of x and y tensor rows.  The frozen extractor layers of
the model run once per example (featurize) and the featurized, sharded examples are
written once for all rounds.  Each training round is: one local pass per shard
(streamed, see ``operators.training``), a Spark merge of the deltas, one new model
version written to storage, and one evaluation job on the test examples, which runs
on a second driver thread while the next round trains.  Round outputs are written as
they finish, so a stopped run resumes from its last round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import convolution as CV
from ..functions import images as IMG
from ..functions import learner as L
from ..functions.columns import DEFAULT_SEED
from ..operators import examples as E
from ..operators import global_batches as GB
from ..operators import merge as M
from ..operators import scoring as SC
from ..operators import sharding as SH
from ..operators import store as S
from ..operators import training as TR
from ..session import code_fingerprint, ship_package, work_path
from ..sources.checkpoint import save_model, training_config
from ..sources.sinks import read_latest, read_newest_per_key, write_table
from ..sources.tables import read_table

N_SHARDS = 8
#: additive steps that one task takes before weights and optimizers are written
STEPS_PER_SPAN = 256
WEIGHTINGS = {"mean": None, "acc": (1, 0), "size": (0, 1), "both": (1, 1)}


def run_key(spark: SparkSession, data_dir: str, *params,
             tables: tuple[str, ...] = ("feature_rows", "label_rows", "model_weights")) -> str:
    """Names a run by the rows of its inputs, its parameters and the code version.

    A stopped run resumes under its key; after a change of the input a new run begins.
    """
    rows = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        rows.append(tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()))
    return hashlib.md5(repr((data_dir, rows, params, code_fingerprint())).encode()).hexdigest()[:12]


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "feature_rows"), read_table(spark, data_dir, "label_rows"),
            read_table(spark, data_dir, "model_weights"))


# --- featurize ---------------------------------------------------------------------------------------
def featurize(examples: DataFrame, model: L.Model) -> DataFrame:
    """Replace raw ``features`` (pixel values) by the frozen extractor's output."""
    bc = SC.broadcast_model(examples.sparkSession, model)
    return examples.withColumn("features", SC.features_udf(bc)(F.col("features")))


def featurize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid example of either split passed once through the frozen extractor."""
    x, y, w = _tables(spark, data_dir)
    return featurize(E.valid_examples(x, y), SC.load_model(w)).select(
        "source", "row_idx", "split", "label", "features")


# --- scoring -------------------------------------------------------------------------------------------
def _test_and_model(spark: SparkSession, data_dir: str):
    x, y, w = _tables(spark, data_dir)
    model = SC.load_model(w)
    return E.valid_examples(x, y, "test"), SC.broadcast_model(spark, model)


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every valid test example under the given model."""
    test, bc = _test_and_model(spark, data_dir)
    return test.select("source", "row_idx", SC.probs_udf(bc)(F.col("features")).alias("probs"))


def scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid test examples with the given model's predicted class and loss."""
    test, bc = _test_and_model(spark, data_dir)
    o = SC.outcome_udf(bc)(F.col("features"), F.col("label"))
    return test.select("source", "row_idx", "label", o.alias("o")).select(
        "source", "row_idx", "label", "o.predicted", "o.loss")


def predict_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable class of every valid test example (ties to the lowest class)."""
    s = scored_test(spark, data_dir)
    return s.select("source", "row_idx", "label", "predicted", (F.col("predicted") == F.col("label")).alias("correct"))


def top_k_predictions_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most probable classes of every valid test example, with their probabilities."""
    test, bc = _test_and_model(spark, data_dir)
    t = test.select("source", "row_idx", "label", SC.topk_udf(bc, k)(F.col("features")).alias("t"))
    return t.select("source", "row_idx", "t.classes", "t.probs",
                    F.array_contains("t.classes", F.col("label")).alias("hit"))


def evaluate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy loss and top-1 accuracy of the given model on the held-out examples."""
    return SC.evaluate(scored_test(spark, data_dir))


def per_class_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the given model broken down by true class."""
    return SC.per_class_accuracy(scored_test(spark, data_dir))


# --- prepared training data ----------------------------------------------------------------------------
def prepare_training(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "label",
                     n_shards: int = N_SHARDS, validation_split: float = 0.1, seed: int = DEFAULT_SEED):
    """Featurize, shard and write the examples once: (train, test, sizes, weights table).

    train rows carry shard, k (position in the shard in file order) and role
    ('train' or 'validation': the last ``validation_split`` of each shard).
    """
    x, y, w = _tables(spark, data_dir)
    model = SC.load_model(w)
    feats = featurize(E.valid_examples(x, y), model)
    train = feats.filter(F.col("split") == "train")
    if mode == "label":
        sharded = SH.shard_by_label(train, n_shards)
    elif mode == "even":
        total = train.count()
        sharded = SH.shard_evenly(SH.shuffle_ordinal(train, seed, total=total), n_shards, total=total) \
            .drop("ordinal")
    elif mode == "single":
        sharded = train.withColumn("shard", F.lit(0))
    else:
        raise ValueError(f"unknown sharding mode {mode!r}")
    ranked = SH.file_ordinal(sharded, ["shard"], name="k")
    sizes_df = sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))
    keep = F.floor(F.col("size") * F.lit(1.0 - validation_split))
    train_rows = (ranked.join(F.broadcast(sizes_df), "shard")
                  .withColumn("role", F.when(F.col("k") < keep, "train").otherwise("validation")))
    train_t = write_table(train_rows.select("source", "row_idx", "label", "features", "shard", "k", "role"),
                          f"{out_dir}/train", partition_by=["shard"])
    test_t = write_table(feats.filter(F.col("split") == "test").select("source", "row_idx", "label", "features"),
                         f"{out_dir}/test")
    sizes = write_table(train_t.groupBy("shard").agg(F.count(F.lit(1)).alias("size")), f"{out_dir}/sizes")
    return train_t, test_t, sizes, w


def _history_row(spark, path: str, fields: dict) -> None:
    schema = T.StructType([T.StructField(k, t) for k, (t, _) in fields.items()])
    write_table(spark.createDataFrame([tuple(v for _, v in fields.values())], schema), path, read_back=False)


def _history(spark: SparkSession, hist_path: str, key: str) -> DataFrame | None:
    """One row per round (or epoch): the newest recorded version of each."""
    return read_newest_per_key(spark, hist_path, [key])


def _resume_point(spark: SparkSession, hist_path: str, key: str) -> int:
    done = _history(spark, hist_path, key)
    if done is None:
        return 0
    r = done.agg(F.max(key).alias("r")).collect()[0]["r"]
    return int(r or 0)


# --- synchronous federated rounds --------------------------------------------------------------------------
def fit_sync(train: DataFrame, test: DataFrame, sizes: DataFrame, weights: DataFrame, out_dir: str,
             rounds: int = 20, epochs_per_round: int = 1, cfg: TR.LocalTraining = TR.LocalTraining(128),
             weightages=(1, 0), n_shards: int = N_SHARDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synchronous federated averaging; returns history (round, n, loss, accuracy, trained_shards).

    Every shard larger than one batch trains from the current weights with a fresh
    optimizer; weights lose sum_i w_i * delta_i (``weightages`` None means 1/S).
    """
    spark = train.sparkSession
    if weightages is not None:
        M.check_weightages(weightages)
    trainable = TR.trainable_sizes(sizes, cfg.batch_size)
    n_trainable = trainable.count()
    if n_trainable == 0:
        raise ValueError("no shard holds more examples than one batch; nothing can train")
    data = (train.filter(F.col("role") == "train")
            .join(F.broadcast(trainable.select("shard")), "shard", "left_semi"))
    hist = f"{out_dir}/history"
    start = _resume_point(spark, hist, "round")
    table = weights if start == 0 else read_latest(spark, f"{out_dir}/model/round={start}")
    model = SC.load_model(table)

    def score(r: int, scored_model) -> None:
        metrics = TR.evaluate_features(test, scored_model)
        _history_row(spark, f"{hist}/round={r}", {
            "n": (T.LongType(), metrics["n"]), "loss": (T.DoubleType(), metrics["loss"]),
            "accuracy": (T.DoubleType(), metrics["accuracy"]),
            "trained_shards": (T.IntegerType(), int(n_trainable))})

    # a round's evaluation needs only that round's model, so it runs while the next round trains
    with ThreadPoolExecutor(max_workers=1) as scorer:
        pending = None
        for r in range(start + 1, rounds + 1):
            states = None
            res = None
            for e in range(epochs_per_round):
                last = e == epochs_per_round - 1
                res = write_table(TR.local_pass(data, model, cfg, n_shards, [TR.shuffled_order(seed, r, e)],
                                                states=states, keep_state=not last, resume_params=True),
                                  f"{out_dir}/passes/round={r}/epoch={e}")
                if not last:
                    states = TR.collect_states(res)
            results = TR.shard_results(res, sizes, "run", r)
            # one row per trained shard of this run (at most n_shards), so the weights are
            # computed on the driver and applied as a literal map in a single aggregation
            stats = [(int(x["shard"]), float(x["acc"]), int(x["size"])) for x in
                     results.groupBy("shard").agg(F.first("acc").alias("acc"), F.first("size").alias("size"))
                     .collect()]
            merged = M.merge_with_weights(results, M.weights_from_stats(stats, weightages))
            table, model = TR.next_model(table, merged, f"{out_dir}/model/round={r}")
            if pending is not None:
                pending.result()
            pending = scorer.submit(score, r, model)
        if pending is not None:
            pending.result()
    return _history(spark, hist, "round").select(F.col("round").cast("int"), "n", "loss", "accuracy",
                                                 "trained_shards")


def federated_training_sync_job(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Synchronous federated rounds over 8 label shards, merged by accuracy share, scored each round."""
    out = work_path(spark, "federated_training_sync", run_key(spark, data_dir, rounds))
    train, test, sizes, w = prepare_training(spark, data_dir, f"{out}/data", "label")
    return fit_sync(train, test, sizes, w, f"{out}/fit", rounds).select("round", "n", "loss", "accuracy")


# --- train_shards ---------------------------------------------------------------------------------------------
def train_shards_job(spark: SparkSession, data_dir: str, batch_size: int = 128) -> DataFrame:
    """One round of local training per label shard: delta, last-epoch accuracy and size per chunk."""
    out = work_path(spark, "train_shards", run_key(spark, data_dir, batch_size))
    train, _, sizes, w = prepare_training(spark, data_dir, f"{out}/data", "label")
    cfg = TR.LocalTraining(batch_size)
    model = SC.load_model(w)
    trainable = TR.trainable_sizes(sizes, batch_size)
    data = train.filter(F.col("role") == "train").join(F.broadcast(trainable.select("shard")), "shard", "left_semi")
    res = write_table(TR.local_pass(data, model, cfg, N_SHARDS, [TR.shuffled_order(DEFAULT_SEED, 1, 0)]),
                      f"{out}/pass")
    trained = (res.filter(F.col("kind") == "delta").join(sizes, "shard")
               .select("shard", "tensor", "chunk", "size", F.lit(True).alias("trained"), "acc",
                       F.transform("values", lambda v: v.cast("float")).alias("values")))
    # shards too small to train: one row per trainable chunk with null values (bounded by shards x chunks)
    idle = [r["shard"] for r in sizes.filter(F.col("size") <= batch_size).collect()]
    size_of = {r["shard"]: r["size"] for r in sizes.collect()}
    chunks = [(r["tensor"], r["chunk"]) for r in w.filter("trainable").select("tensor", "chunk").collect()]
    schema = "shard int, tensor string, chunk int, size bigint, trained boolean, acc double, values array<float>"
    idle_rows = spark.createDataFrame([(s, t, c, size_of[s], False, None, None) for s in idle for t, c in chunks],
                                      schema)
    return trained.unionByName(idle_rows)


# --- additive (asynchronous) updates -----------------------------------------------------------------------
def fit_additive_epochs(train: DataFrame, sizes: DataFrame, weights: DataFrame, out_dir: str, epochs: int = 20,
                        cfg: TR.LocalTraining = TR.LocalTraining(32), n_shards: int = N_SHARDS,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Each epoch every trainable shard trains one epoch from the shared weights; deltas add up unscaled.

    Each shard keeps its own optimizer state across epochs.  Returns the final weights.
    """
    trainable = TR.trainable_sizes(sizes, cfg.batch_size)
    data = (train.filter(F.col("role") == "train")
            .join(F.broadcast(trainable.select("shard")), "shard", "left_semi"))
    table = weights
    if trainable.limit(1).count() == 0:
        return table
    model = SC.load_model(table)
    states: dict = {}
    for e in range(1, epochs + 1):
        res = write_table(TR.local_pass(data, model, cfg, n_shards, [TR.shuffled_order(seed, "additive", e)],
                                        states=states, keep_state=True),
                          f"{out_dir}/passes/epoch={e}")
        states = TR.collect_states(res)
        merged = M.merge_sum(TR.shard_results(res, sizes, "run", e))
        table, model = TR.next_model(table, merged)
    return table


def federated_training_async_job(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """Additive rounds: every label shard trains one epoch from shared weights, all deltas added unscaled."""
    out = work_path(spark, "federated_training_async", run_key(spark, data_dir, epochs))
    train, _, sizes, w = prepare_training(spark, data_dir, f"{out}/data", "label")
    final = fit_additive_epochs(train, sizes, w, f"{out}/fit", epochs)
    save_model(final, training_config("asynchronous", "epoch", N_SHARDS, 32), f"{out}/final")
    return final.select("tensor", "chunk", "trainable", "values")


def fit_additive_batches(train: DataFrame, sizes: DataFrame, weights: DataFrame, out_dir: str,
                         cfg: TR.LocalTraining = TR.LocalTraining(32), n_shards: int = N_SHARDS) -> DataFrame:
    """Step t: every trainable shard trains its t-th consecutive batch (file order) from the shared
    weights; all deltas are subtracted unscaled.  Each shard keeps its optimizer state.

    The steps are taken in spans of ``STEPS_PER_SPAN``; weights and optimizers are written once per span."""
    trainable = TR.trainable_sizes(sizes, cfg.batch_size)
    rows = train.join(F.broadcast(trainable.select("shard")), "shard", "left_semi") \
        .withColumn("batch", F.expr(f"cast(k div {cfg.batch_size} as int)")) \
        .withColumn("span", F.expr(f"cast(batch div {STEPS_PER_SPAN} as int)"))
    batched = write_table(rows.select("shard", "batch", "k", "features", "label", "span"), f"{out_dir}/batches",
                          partition_by=["span"])
    last = batched.agg(F.max("span").alias("s")).collect()[0]["s"]
    table = weights
    if last is None:
        return table
    model = SC.load_model(table)
    states: dict = {}
    for span in range(int(last) + 1):
        res = write_table(TR.shared_steps(batched.filter(F.col("span") == span), model, cfg, states),
                          f"{out_dir}/steps/span={span}")
        states.update(TR.collect_states(res))
        merged = M.merge_sum(TR.shard_results(res, sizes, "run", span))
        table, model = TR.next_model(table, merged)
    return table


def federated_training_async_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive per-batch rounds over label shards in file order, no validation rows."""
    out = work_path(spark, "federated_training_async_batch", run_key(spark, data_dir))
    train, _, sizes, w = prepare_training(spark, data_dir, f"{out}/data", "label", validation_split=0.0)
    final = fit_additive_batches(train, sizes, w, f"{out}/fit")
    save_model(final, training_config("asynchronous", "batch", N_SHARDS, 32), f"{out}/final")
    return final.select("tensor", "chunk", "trainable", "values")


# --- centralized training ------------------------------------------------------------------------------------
def fit_centralized(train: DataFrame, test: DataFrame, weights: DataFrame, out_dir: str, epochs: int = 50,
                    cfg: TR.LocalTraining = TR.LocalTraining(256), gradients: GB.Gradients = L.head_gradients) -> DataFrame:
    """One model trained on global batches of all train rows, scored after each epoch; returns the history.

    ``train`` numbers its rows from 0 in ``k``.  Weights, optimizer and score of every epoch are written; a stopped run
    goes on from the last.
    """
    spark = train.sparkSession
    hist = f"{out_dir}/history"
    model = SC.load_model(weights)

    def score(e: int, params: list[np.ndarray]) -> None:
        metrics = TR.evaluate_features(test, TR.model_with_head(model, params))
        _history_row(spark, f"{hist}/epoch={e}", {
            "n": (T.LongType(), metrics["n"]), "loss": (T.DoubleType(), metrics["loss"]),
            "accuracy": (T.DoubleType(), metrics["accuracy"])})

    params = GB.fit_global(train, L.head_params(model), cfg.new_optimizer(), f"{out_dir}/training", epochs, cfg.batch_size,
                           score, gradients)
    save_model(TR.model_table(spark, TR.model_with_head(model, params)),
               training_config("synchronous", "batch", None, cfg.batch_size), f"{out_dir}/final")
    return _history(spark, hist, "epoch").select(F.col("epoch").cast("int"), "n", "loss", "accuracy")


def centralized_training_job(spark: SparkSession, data_dir: str, epochs: int = 50) -> DataFrame:
    """The single-learner baseline: all valid train examples, 50 epochs of batch 256, scored each epoch."""
    out = work_path(spark, "centralized_training", run_key(spark, data_dir, epochs))
    train, test, _, w = prepare_training(spark, data_dir, f"{out}/data", "single", validation_split=0.0)
    return fit_centralized(train, test, w, f"{out}/fit", epochs)


# --- sharding study -----------------------------------------------------------------------------------------
def sharding_study_job(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Held-out accuracy of synchronous training under label and shuffled-even sharding, four merges each."""
    out = work_path(spark, "sharding_study", run_key(spark, data_dir, rounds))
    data = {s: prepare_training(spark, data_dir, f"{out}/data/{s}", s) for s in ("label", "even")}

    def study(case: tuple[str, str]) -> tuple:
        sharding, weighting = case
        hist = fit_sync(*data[sharding], f"{out}/fit/{sharding}/{weighting}", rounds, weightages=WEIGHTINGS[weighting])
        last = hist.filter(F.col("round") == rounds).collect()[0]
        return (sharding, weighting, int(last["n"]), int(last["trained_shards"]), last["loss"], last["accuracy"])

    # a fit keeps one core per shard busy, and none between its rounds; the fits do not depend on each other
    with ThreadPoolExecutor(max_workers=len(WEIGHTINGS)) as fits:
        rows = list(fits.map(study, [(s, w) for s in data for w in WEIGHTINGS]))
    schema = ("sharding string, weighting string, n bigint, trained_shards int, final_loss double, "
              "final_accuracy double")
    return spark.createDataFrame(rows, schema)


# --- extract_pretrained_features -------------------------------------------------------------------------
def load_extractor(layers: DataFrame) -> list[CV.ConvBlock]:
    """Collect the layers of a convolutional extractor (tensor, position, shape, values), whose size is fixed."""
    return CV.blocks_from_rows([r.asDict() for r in layers.collect()])


def extracted(images: DataFrame, blocks: list[CV.ConvBlock], *columns: str, method: str = "nearest", size: int = 224) -> DataFrame:
    """``columns`` and the features of every file in ``content`` that is an image, resized to ``size`` x ``size`` RGB."""
    spark = images.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(blocks)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = []
            # one image at a time: what the convolutions see is nine times as large as the image
            for content in batch["content"]:
                found = IMG.inspect_image(content, want_pixels=True)
                if found.ok and found.pixels is not None:
                    rgb = IMG.RESIZE_METHODS[method](IMG.to_rgb(found.pixels), size, size)
                    features.append(CV.extract(shared.value, rgb[None])[0])
                else:
                    features.append(None)
            yield batch[list(columns)].assign(features=pd.Series(features, index=batch.index, dtype=object))

    rows = images.select("content", *columns)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInPandas(extract, f"{kinds}, features array<float>").where("features is not null")


def extract_pretrained_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """1,568 features of every stored image, by the frozen convolutional extractor, written by split."""
    from .store import image_contents

    files = S.parse_store(image_contents(spark, data_dir)).where("is_image")
    blocks = load_extractor(read_table(spark, data_dir, "extractor_layers"))
    feats = extracted(files.withColumnRenamed("root", "split"), blocks, "split", "landmark_id", "id", "path")
    out = work_path(spark, "extract_pretrained_features", run_key(spark, data_dir, tables=("image_files", "extractor_layers")))
    return write_table(feats, out, partition_by=["split"])


# --- SQL (DuckDB) restating the scoring jobs ----------------------------------------------------------
def _flat(tensor: str) -> str:
    return f"(select flatten(list(values order by chunk)) from model_weights where tensor = '{tensor}')"


MODEL_CTE = (
    "mw as (select "
    f"list_transform({_flat('extractor/kernel')}, lambda v: cast(v as double)) as ke, "
    f"list_transform({_flat('extractor/bias')}, lambda v: cast(v as double)) as be, "
    f"list_transform({_flat('dense_1/kernel')}, lambda v: cast(v as double)) as k1, "
    f"list_transform({_flat('dense_1/bias')}, lambda v: cast(v as double)) as b1, "
    f"list_transform({_flat('dense_2/kernel')}, lambda v: cast(v as double)) as k2, "
    f"list_transform({_flat('dense_2/bias')}, lambda v: cast(v as double)) as b2), "
    "mt as (select ke, be, b1, b2, "
    "list_transform(range(48), lambda j: list_transform(range(48), lambda i: ke[i * 48 + j + 1])) as kte, "
    "list_transform(range(128), lambda j: list_transform(range(48), lambda i: k1[i * 128 + j + 1])) as kt1, "
    "list_transform(range(1066), lambda j: list_transform(range(128), lambda i: k2[i * 1066 + j + 1])) as kt2 "
    "from mw)")
# relu(x K_e + b_e) with x = values / 255
FEATURES_SQL = ("list_transform(range(48), lambda j: greatest(0.0, list_dot_product("
                "list_transform(features, lambda v: cast(v as double) / 255.0), kte[j + 1]) + be[j + 1]))")


TEST_ONLY = "where split = 'test'"


def _scored_cte(split_filter: str) -> str:
    from .examples import VALID_CTE
    return (
        f"{VALID_CTE}, {MODEL_CTE}, "
        f"h as (select source, row_idx, split, label, {FEATURES_SQL} as h from valid, mt {split_filter}), "
        "g as (select source, row_idx, split, label, list_transform(range(128), lambda j: "
        "greatest(0.0, list_dot_product(h, kt1[j + 1]) + b1[j + 1])) as g from h, mt), "
        "z as (select source, row_idx, split, label, list_transform(range(1066), lambda j: "
        "list_dot_product(g, kt2[j + 1]) + b2[j + 1]) as z from g, mt), "
        "p as (select source, row_idx, split, label, list_transform(z, lambda v: exp(v - list_max(z))) as e "
        "from z), "
        "probs as (select source, row_idx, split, label, list_transform(e, lambda v: v / list_sum(e)) as probs "
        "from p), "
        "scored as (select *, cast(list_position(probs, list_max(probs)) - 1 as integer) as predicted, "
        "-ln(probs[label + 1]) as loss from probs)")


FEATURIZE_SQL = (f"with {_scored_cte('')} select source, row_idx, split, label, h as features from h")
PREDICT_SQL = f"with {_scored_cte(TEST_ONLY)} select source, row_idx, probs from probs"
PREDICT_CLASSES_SQL = (f"with {_scored_cte(TEST_ONLY)} "
                       "select source, row_idx, label, predicted, predicted = label as correct from scored")
TOP_K_PREDICTIONS_SQL = (
    f"with {_scored_cte(TEST_ONLY)}, "
    "s as (select source, row_idx, label, list_slice(list_sort(list_transform(range(1066), "
    "lambda j: {'np': -probs[j + 1], 'c': cast(j as integer)})), 1, 5) as top from probs) "
    "select source, row_idx, list_transform(top, lambda t: t.c) as classes, "
    "list_transform(top, lambda t: -t.np) as probs, list_contains(list_transform(top, lambda t: t.c), label) "
    "as hit from s")
EVALUATE_MODEL_SQL = (f"with {_scored_cte(TEST_ONLY)} "
                      "select count(*) as n, avg(loss) as loss, avg(case when predicted = label then 1.0 else 0.0 end) "
                      "as accuracy from scored")
PER_CLASS_ACCURACY_SQL = (f"with {_scored_cte(TEST_ONLY)} "
                          "select label, count(*) as n, count(*) filter (where predicted = label) as correct, "
                          "cast(count(*) filter (where predicted = label) as double) / count(*) as accuracy "
                          "from scored group by label")
