"""Update-log and merge jobs against SQL; merge arithmetic on the worked three-shard example."""

import pytest

from support import assert_same_as_sql, sf_dir
from tessella.operators import merge as M
from tessella.plans import updates as UP

CASES = [
    (UP.dedupe_worker_updates_job, UP.DEDUPE_WORKER_UPDATES_SQL),
    (UP.shard_weights_job, UP.SHARD_WEIGHTS_SQL),
    (UP.merge_mean_job, UP.MERGE_MEAN_SQL),
    (UP.merge_weighted_job, UP.MERGE_WEIGHTED_SQL),
    (UP.merge_sum_job, UP.MERGE_SUM_SQL),
    (UP.weight_delta_job, UP.WEIGHT_DELTA_SQL),
    (UP.apply_delta_job, UP.APPLY_DELTA_SQL),
    (UP.merge_round_job, UP.MERGE_ROUND_SQL),
    (UP.late_update_report_job, UP.LATE_UPDATE_REPORT_SQL),
    (UP.round_progress_job, UP.ROUND_PROGRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, duck, job, sql, sf):
    d = sf_dir(sf)
    assert_same_as_sql(job(spark, d), duck, sql, d)


def _three_shards(spark, accs=(0.5, 0.25, 0.25)):
    rows = [(i + 1, "run", 0, i, 1, accs[i], size, "dense/kernel", 0, delta, None)
            for i, (size, delta) in enumerate([(100, [1.0, 0.0]), (100, [0.0, 2.0]), (200, [-1.0, 4.0])])]
    schema = ("update_id long, run_id string, round int, shard int, attempt int, acc double, size long, "
              "tensor string, chunk int, values array<float>, sent_at timestamp")
    return M.first_attempts(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("weightages,weights,new", [
    ((1, 0), [0.5, 0.25, 0.25], [9.75, 8.5]),
    ((0, 1), [0.25, 0.25, 0.5], [10.25, 7.5]),
    ((3, 1), [0.4375, 0.25, 0.3125], [9.875, 8.25]),
])
def test_worked_merge(spark, weightages, weights, new):
    results = _three_shards(spark)
    w = M.shard_weights(results, weightages)
    got = [r["weight"] for r in w.orderBy("shard").collect()]
    assert got == pytest.approx(weights)
    merged = M.merge_weighted(results, w).select("tensor", "chunk", "values")
    model = spark.createDataFrame([("dense/kernel", 0, [2], True, 0, [10.0, 10.0])],
                                  "tensor string, position int, shape array<int>, trainable boolean, "
                                  "chunk int, values array<float>")
    out = M.apply_delta(model, merged).collect()[0]["values"]
    assert out == pytest.approx(new)


def test_worked_mean_and_sum(spark):
    results = _three_shards(spark)
    assert M.merge_mean(results).collect()[0]["values"] == pytest.approx([0.0, 2.0])
    assert M.merge_sum(results).collect()[0]["values"] == pytest.approx([0.0, 6.0])


def test_all_zero_accuracy_falls_back_to_equal_shares(spark):
    w = M.shard_weights(_three_shards(spark, (0.0, 0.0, 0.0)), (1, 0))
    assert [r["weight"] for r in w.collect()] == pytest.approx([1 / 3] * 3)


@pytest.mark.parametrize("bad", [(0, 0), (-1, 2), None, (1,)])
def test_bad_weightages_raise(spark, bad):
    with pytest.raises(ValueError):
        M.shard_weights(_three_shards(spark), bad)


def test_checkpoint_roundtrip_is_bit_exact(spark):
    d = sf_dir("sf0.01")
    got = UP.model_checkpoint_roundtrip_job(spark, d)
    orig = spark.read.parquet(f"{d}/model_weights.parquet")
    cols = ["tensor", "chunk", "position", "shape", "trainable", "values"]
    assert got.select(*cols).exceptAll(orig.select(*cols)).count() == 0
    assert orig.select(*cols).exceptAll(got.select(*cols)).count() == 0
    import json
    assert json.loads(got.first()["config"]) == {"mode": "synchronous", "frequency": "epoch",
                                                 "num_workers": None, "batch_size": 32}


def test_merge_round_without_trained_shards_fails(spark):
    rows = [(1, "run", 0, 0, 1, None, 10, "dense/kernel", 0, None, None)]
    schema = ("update_id long, run_id string, round int, shard int, attempt int, acc double, size long, "
              "tensor string, chunk int, values array<float>, sent_at timestamp")
    upd = spark.createDataFrame(rows, schema)
    model = spark.createDataFrame([("dense/kernel", 0, [2], True, 0, [10.0, 10.0])],
                                  "tensor string, position int, shape array<int>, trainable boolean, "
                                  "chunk int, values array<float>")
    with pytest.raises(ValueError):
        UP.merge_round(model, upd, "run", 0)


@pytest.mark.parametrize("weightages", [(1, 0), (0, 1), (3, 1), (1, 1), None])
def test_driver_side_weights_equal_the_spark_ones(spark, weightages):
    results = _three_shards(spark)
    spark_w = (M.mean_weights(results) if weightages is None else M.shard_weights(results, weightages))
    want = {r["shard"]: r["weight"] for r in spark_w.collect()}
    stats = [(r["shard"], r["acc"], r["size"]) for r in
             results.select("shard", "acc", "size").distinct().collect()]
    got = M.weights_from_stats(stats, weightages)
    assert got == pytest.approx(want)
    merged = M.merge_with_weights(results, got).collect()[0]["values"]
    ref = (M.merge_weighted(results, spark_w).collect()[0]["values"])
    assert merged == pytest.approx(ref)
