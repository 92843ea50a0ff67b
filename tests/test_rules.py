"""Boundary cases built here, and results that must not depend on how rows are partitioned."""

import pytest
from pyspark.sql import functions as F

from support import sf_dir
from tessella.operators import curation as C
from tessella.operators import examples as E
from tessella.operators import sharding as SH
from tessella.plans import curation as PC
from tessella.plans import examples as XP


def test_repeated_rows_do_not_make_a_class_eligible(spark):
    rows = ([(f"a{i}", None, 1) for i in range(49)] + [(f"b{i}", None, 2) for i in range(50)]
            + [(f"c{i % 49}", None, 3) for i in range(50)])
    index = spark.createDataFrame(rows, "id string, url string, landmark_id bigint")
    got = {r["landmark_id"]: r["n_ids"] for r in C.eligible_classes(C.clean_index(index), 50).collect()}
    assert got == {2: 50}


def test_quotas_are_inclusive_and_cover_the_range(spark):
    classes = spark.range(5000).withColumnRenamed("id", "landmark_id")
    counts = {r["quota"]: r["count"] for r in C.class_quota(classes, 30, 50).groupBy("quota").count().collect()}
    assert set(counts) == set(range(30, 51))
    assert all(abs(c / 5000 - 1 / 21) < 0.02 for c in counts.values())
    other = {r["landmark_id"]: r["quota"] for r in C.class_quota(classes, 30, 50, seed=7).collect()}
    base = {r["landmark_id"]: r["quota"] for r in C.class_quota(classes, 30, 50).collect()}
    assert other != base


def test_one_hot_boundaries(spark):
    df = spark.createDataFrame([("y_train_0.npy", 0, [0.0, 0.0, 1.0]), ("y_train_0.npy", 1, [0.0, 1.0, 1.0]),
                                ("y_train_0.npy", 2, [0.0, 0.0, 0.0]), ("y_train_0.npy", 3, [0.5, 2.0, 1.0])],
                               "file string, row_idx long, one_hot array<float>")
    got = {r["row_idx"]: (r["label"], r["n_ones"]) for r in E.decode_one_hot(df).collect()}
    assert got == {0: (2, 1), 1: (1, 2), 2: (None, 0), 3: (2, 1)}


def _examples(spark, n, label=0, files=1):
    rows = [(f"x_train_{i % files:03d}.npy", i, label) for i in range(n)]
    return spark.createDataFrame(rows, "source string, row_idx long, label int")


def test_validation_split_of_25(spark):
    df = SH.validation_split(_examples(spark, 25, files=3).withColumn("shard", F.lit(0)), 0.1)
    roles = [r["role"] for r in df.orderBy("source", "row_idx").collect()]
    assert roles.count("train") == 22 and roles.count("validation") == 3
    ordered = df.orderBy("source", "row_idx").collect()
    assert [r["role"] for r in ordered[-3:]] == ["validation"] * 3


def test_batches_of_70(spark):
    df = SH.assign_batches(_examples(spark, 70).withColumn("shard", F.lit(0)), 32)
    sizes = {r["batch"]: r["count"] for r in df.groupBy("batch").count().collect()}
    assert sizes == {0: 32, 1: 32, 2: 6}


def test_label_shards(spark):
    df = spark.createDataFrame([(0,), (7,), (8,), (1065,)], "label int")
    assert [r["shard"] for r in SH.shard_by_label(df, 8).collect()] == [0, 7, 0, 1]


def test_a_shard_trains_only_above_one_batch(spark):
    df = _examples(spark, 32).withColumn("shard", F.lit(0)).unionByName(
        _examples(spark, 33).withColumn("shard", F.lit(1)))
    got = {r["shard"]: r["trains"] for r in SH.trainable_shards(df, 32).collect()}
    assert got == {0: False, 1: True}


def test_backfill_worked_example(spark):
    rows = [(1, x, 3, x not in "bcd") for x in "abcdefg"]
    cand = spark.createDataFrame(rows, "landmark_id long, id string, quota int, usable boolean")
    kept = C.backfill(cand, [F.col("id")], 3).orderBy("rank").collect()
    assert [(r["id"], r["is_backup"], r["rank"]) for r in kept] == [("a", False, 1), ("e", True, 2), ("f", True, 3)]
    short = spark.createDataFrame([(1, x, 3, x in "ag") for x in "abcdefg"],
                                  "landmark_id long, id string, quota int, usable boolean")
    assert [r["id"] for r in C.backfill(short, [F.col("id")], 3).orderBy("rank").collect()] == ["a", "g"]


@pytest.mark.parametrize("job", [PC.build_train_selection_job, PC.backup_pool_job, XP.shuffle_rows_job,
                                 XP.shard_evenly_job, XP.validation_split_job],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    d = sf_dir("sf0.1")
    base = sorted(map(tuple, job(spark, d).collect()))
    changed = {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        again = sorted(map(tuple, job(spark, d).collect()))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert again == base
