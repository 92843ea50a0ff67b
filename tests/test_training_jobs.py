"""Training jobs on the tables: the rules each must obey (sizes, frozen tensors, finiteness, failure)."""

import math
import threading

import numpy as np
import pytest

from support import sf_dir
from tessella.plans import modeling as MP


def test_sync_fails_when_no_shard_can_train(spark):
    with pytest.raises(ValueError):
        MP.federated_training_sync_job(spark, sf_dir("sf0.01"), rounds=1)


def test_train_shards_sizes_and_untrained_rows(spark):
    rows = MP.train_shards_job(spark, sf_dir("sf0.01")).collect()
    per = {}
    for r in rows:
        per.setdefault(r["shard"], set()).add((r["size"], r["trained"]))
    assert all(len(v) == 1 for v in per.values())
    assert all(not trained and size <= 128 for v in per.values() for size, trained in v)
    assert all(r["values"] is None and r["acc"] is None for r in rows)


def test_additive_epochs_keep_frozen_tensors_and_stay_finite(spark, tmp_path):
    d = sf_dir("sf0.01")
    train, _, sizes, w = MP.prepare_training(spark, d, str(tmp_path / "data"), "label")
    final = MP.fit_additive_epochs(train, sizes, w, str(tmp_path / "fit"), epochs=2)
    orig = {(r["tensor"], r["chunk"]): r for r in w.collect()}
    got = final.collect()
    assert len(got) == len(orig)
    changed = 0
    for r in got:
        o = orig[(r["tensor"], r["chunk"])]
        assert all(math.isfinite(v) for v in r["values"])
        if not r["trainable"]:
            assert r["values"] == o["values"]
        else:
            changed += r["values"] != o["values"]
    assert changed > 0


def test_centralized_history_has_fixed_n(spark, tmp_path):
    d = sf_dir("sf0.01")
    train, test, _, w = MP.prepare_training(spark, d, str(tmp_path / "data"), "single", validation_split=0.0)
    hist = MP.fit_centralized(train, test, w, str(tmp_path / "fit"), epochs=2).orderBy("epoch").collect()
    assert [r["epoch"] for r in hist] == [1, 2]
    assert len({r["n"] for r in hist}) == 1 and hist[0]["n"] == test.count()
    # a stopped run resumes: asking for one more epoch trains only that epoch
    more = MP.fit_centralized(train, test, w, str(tmp_path / "fit"), epochs=3).orderBy("epoch").collect()
    assert [r["epoch"] for r in more] == [1, 2, 3]
    assert more[:2] == hist


def test_fits_of_the_study_run_side_by_side(spark, monkeypatch):
    meeting = threading.Barrier(len(MP.WEIGHTINGS), timeout=60)

    def fit(*_, weightages):
        meeting.wait()
        return spark.createDataFrame([(20, 5, 1.5, 0.5, 8)], "round int, n bigint, loss double, accuracy double, trained_shards int")

    monkeypatch.setattr(MP, "prepare_training", lambda *_: (None,) * 4)
    monkeypatch.setattr(MP, "fit_sync", fit)
    rows = MP.sharding_study_job(spark, sf_dir("sf0.01")).collect()
    assert {(r["sharding"], r["weighting"]) for r in rows} == {(s, w) for s in ("label", "even") for w in MP.WEIGHTINGS}
