"""Rows that must survive: late log rows, chunks of weightless shards, and examples without their one-hot vectors."""

import datetime as dt

from support import sf_dir

from tessella.operators import examples as E
from tessella.operators import merge as M
from tessella.operators.sharding import shard_by_label
from tessella.plans import modeling
from tessella.sources.tables import FETCH_LOG_SCHEMA, read_table
from tessella.streaming.fetch_log import ingest_fetch_log


def test_attempts_that_arrive_far_out_of_order_are_kept(spark, tmp_path):
    when = dt.datetime(2026, 3, 1, 12)
    for k, hours in enumerate((0, 48, 1, 48)):  # the third file holds a row far behind the second; the last repeats it
        row = (k % 3 if k < 3 else 1, "img", "http://x/", when, when + dt.timedelta(hours=hours), " OK", 200, "image/png", 5, 7)
        spark.createDataFrame([row], FETCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    got = ingest_fetch_log(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))
    assert sorted((r["attempt_id"], r["status"]) for r in got.collect()) == [(0, "ok"), (1, "ok"), (2, "ok")]


def test_a_chunk_sent_only_by_weightless_shards_merges_to_zeros(spark):
    rows = [("r", 0, 0, 1.0, 5, "a", 0, [1.0, 2.0], True), ("r", 0, 1, 0.0, 5, "b", 0, [3.0], True)]
    results = spark.createDataFrame(rows, "run_id string, round int, shard int, acc double, size long, tensor string, "
                                          "chunk int, values array<double>, trained boolean")
    merged = M.merge_weighted(results, M.shard_weights(results, (1, 0))).collect()
    assert {r["tensor"]: r["values"] for r in merged} == {"a": [1.0, 2.0], "b": [0.0]}
    assert {r["tensor"]: r["values"] for r in M.merge_with_weights(results, {0: 1.0, 1: 0.0}).collect()} == {"a": [1.0, 2.0], "b": [0.0]}


def test_no_exchange_carries_one_hot_vectors(spark):
    x, y = (read_table(spark, sf_dir("sf0.001"), t) for t in ("feature_rows", "label_rows"))
    sharded = shard_by_label(E.valid_examples(x, y, "train")).select("source", "row_idx", "shard")
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    below_join = [line for line in plan.split("\n") if "first(one_hot" in line or "first(values" in line]
    assert "Exchange" in plan and not below_join


def test_a_run_is_named_by_the_rows_of_its_input(spark, tmp_path):
    rows = spark.createDataFrame([("x_test_0.npy", 0)], "file string, row_idx long")
    keys = []
    for n in (1, 2):
        rows.limit(1).union(rows.where(f"{n} = 2")).write.mode("overwrite").parquet(str(tmp_path / "t.parquet"))
        keys += [modeling.run_key(spark, str(tmp_path), 5, tables=("t",)) for _ in range(2)]
    assert keys[0] == keys[1] != keys[2] == keys[3]
